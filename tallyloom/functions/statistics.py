"""Column functions for confidence intervals and aggregate statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, var_samp, when

from tallyloom.functions.text import ColumnOrName
from tallyloom.layout import MIN_GROUP_SIZE

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96


def wilson_interval(
    successes: Column, total: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion. A bound is exactly 0 or 1 when the proportion is."""
    centre = successes + z * z / 2
    margin = z * sqrt(successes / total * (total - successes) + z * z / 4)
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (total + z * z))
    upper = when(successes == total, 1.0).otherwise((centre + margin) / (total + z * z))
    return lower, upper


def t_critical_95(dof: Column) -> Column:
    """Approximate the two-sided 95% Student's t critical value with Fisher's expansion (within 1% for dof >= 3)."""
    z = Z_95
    terms = [
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return z + sum(term / dof**power for power, term in enumerate(terms, start=1))


def mean_with_min_count(value: ColumnOrName, min_count: int = MIN_GROUP_SIZE) -> Column:
    """Aggregate function: return the mean, or null if there are fewer than ``min_count`` non-null values."""
    return when(count(value) >= min_count, avg(value))


def sample_variance(value: ColumnOrName) -> Column:
    """Aggregate function: return the sample variance, avoiding floating-point error when all values are equal."""
    return when((F.min(value) == F.max(value)) & (count(value) > 1), 0.0).otherwise(
        var_samp(value)
    )
