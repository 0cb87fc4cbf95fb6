"""The seven headline analyses. Each accepts any DataFrame with the required string columns.

They look similar but intentionally clean their input differently: which answers are trimmed, and whether
``NA`` is a category or a missing value, is part of each published metric's definition.
With ``strict``, a salary that is neither numeric nor missing fails the job instead of being skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyloom.functions.text import in_set
from tallyloom.layout import (
    COMPUTING_MAJORS,
    MIN_GROUP_SIZE,
    PROFESSIONAL_DEVELOPER,
    UNITED_STATES,
)
from tallyloom.operators.aggregates import (
    conditional_share,
    count_values,
    group_mean,
    filter_by_min_group_size,
)
from tallyloom.operators.cleaning import (
    drop_missing,
    explode_answers,
    filter_equals,
    trim_and_drop_missing,
    parse_number,
    trim_fields,
)
from tallyloom.operators.ordering import (
    sort_by_key,
    sort_by_value,
    top_k,
    cast_place_to_int,
)

# Label of the single output row of the CS background ratio.
RATIO_LABEL = "CSBG ratio"

# Sizes of the published top-k lists.
TOP_IDES = 10
TOP_LANGUAGES = 20


def cs_background_ratio(
    survey: DataFrame,
    cohort: str = PROFESSIONAL_DEVELOPER,
    majors: Sequence[str] = COMPUTING_MAJORS,
) -> DataFrame:
    """Compute the share of the cohort with a computing major. Missing majors are included in the denominator."""
    share = conditional_share(
        filter_equals(survey, "professional", cohort), in_set("major", majors)
    )
    return share.select(lit(RATIO_LABEL).alias("label"), "ratio")


def top_ides(survey: DataFrame, k: int = TOP_IDES) -> DataFrame:
    """Return the top ``k`` IDEs by mention count."""
    return _top_k_by_mentions(survey, "ides", "ide", k)


def top_languages(survey: DataFrame, k: int = TOP_LANGUAGES) -> DataFrame:
    """Return the top ``k`` programming languages by mention count."""
    return _top_k_by_mentions(survey, "languages", "language", k)


def salary_by_country(
    survey: DataFrame, min_count: int = MIN_GROUP_SIZE, strict: bool = False
) -> DataFrame:
    """Compute the mean salary per non-missing country with at least ``min_count`` salaries, highest first."""
    means = _mean_salaries(
        trim_and_drop_missing(survey, ["country"]), "country", min_count, strict
    )
    return cast_place_to_int(sort_by_value(means, "avg_salary", "country"))


def salary_by_education(
    survey: DataFrame,
    country: str = UNITED_STATES,
    min_count: int = MIN_GROUP_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Compute the mean salary per education level in ``country``, highest first. ``NA`` is treated as a level."""
    country_responses = filter_equals(
        trim_fields(survey, ["country", "education"]), "country", country
    )
    means = _mean_salaries(country_responses, "education", min_count, strict)
    return cast_place_to_int(sort_by_value(means, "avg_salary", "education"))


def salary_by_country_all(survey: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the mean salary per raw country value, including ``NA`` and small groups, sorted by name."""
    return cast_place_to_int(
        sort_by_key(_mean_salaries(survey, "country", 1, strict), "country")
    )


def salary_by_parents_education(survey: DataFrame, strict: bool = False) -> DataFrame:
    """Compute the worldwide mean salary per raw parental education value, excluding ``NA``, sorted by name."""
    answered = drop_missing(survey, ["parents_education"])
    return cast_place_to_int(
        sort_by_key(
            _mean_salaries(answered, "parents_education", 1, strict),
            "parents_education",
        )
    )


def _top_k_by_mentions(
    survey: DataFrame, question: str, item_col: str, k: int
) -> DataFrame:
    mentions = explode_answers(survey.select(question), question, name=item_col)
    return top_k(count_values(mentions, item_col), "mentions", item_col, k)


def _mean_salaries(
    survey: DataFrame, group_col: str, min_count: int, strict: bool
) -> DataFrame:
    salaries = parse_number(survey, "salary", on_error="fail" if strict else "null")
    return filter_by_min_group_size(
        group_mean(salaries, [group_col], "salary"), minimum=min_count
    ).drop("n")
