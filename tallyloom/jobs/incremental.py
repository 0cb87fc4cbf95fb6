"""Update tables incrementally, without reprocessing previously loaded input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tallyloom.functions.dates import utc_date
from tallyloom.layout import MIN_GROUP_SIZE, positions_of
from tallyloom.operators.records import parse_records
from tallyloom.operators.responses import latest_responses, filter_valid_salaries
from tallyloom.sources.csv_files import list_deliveries, read_delivered_lines
from tallyloom.sources.deltas import DeltaTable, filter_by_keys
from tallyloom.workspace import collect_bounded, materialize

MAX_YEARS = 10_000

# Identifies one delivery of a file. All lines of a delivery must arrive together.
DELIVERY_KEY = ["file_name", "landed_at"]

_TOTALS_COLUMNS = ["country", "n", "salary_sum"]


def update_salary_totals_from(spark: SparkSession, source: str, output: str) -> None:
    """Update the salary totals with new files from a CSV directory, or a lines table if the path ends in .parquet."""
    if source.rstrip("/").endswith(".parquet"):
        update_salary_totals(spark.read.parquet(source), output)
    else:
        # List before reading, so that a file arriving in between is not marked as loaded without its lines.
        deliveries = list_deliveries(spark, source)
        update_salary_totals(
            read_delivered_lines(spark, source, numbered=False), output, deliveries
        )


def update_salary_totals(
    lines: DataFrame, output: str, deliveries: DataFrame | None = None
) -> list[DataFrame]:
    """Merge new deliveries in one batch per UTC year, and return the deliveries in each batch.

    A delivery is new if it is not recorded in the table, regardless of its arrival time. An interrupted run resumes
    from the first uncommitted batch. Pass ``deliveries`` when listing them is cheaper than scanning ``lines``.
    """
    table = DeltaTable(lines.sparkSession, output)
    pending = _find_new_deliveries(lines if deliveries is None else deliveries, table)
    year_col = F.year(utc_date("landed_at"))
    years = sorted(
        collect_bounded(pending.select(year_col).distinct(), MAX_YEARS, "years")
    )
    batches = [pending.filter(year_col == year) for (year,) in years]
    # The first run creates a readable table even if there are no deliveries.
    for batch in batches or [pending]:
        merge_salary_totals(lines, batch, output)
    return batches


def merge_salary_totals(lines: DataFrame, deliveries: DataFrame, output: str) -> None:
    """Add salaries from deliveries not yet loaded to the totals, and mark them as loaded in the same commit."""
    table = DeltaTable(lines.sparkSession, output)
    pending = _find_new_deliveries(deliveries, table)
    if table.exists() and pending.isEmpty():
        return
    records = parse_records(
        filter_lines_by_delivery(lines, pending), positions_of("country", "salary")
    )
    subtotals = (
        filter_valid_salaries(records, ["country"])
        .select("country", lit(1), "salary")
        .toDF(*_TOTALS_COLUMNS)
    )
    if table.exists():
        subtotals = subtotals.union(table.summary().select(*_TOTALS_COLUMNS))
    table.append(
        pending,
        subtotals.groupBy("country").agg(
            F.sum("n").alias("n"), F.sum("salary_sum").alias("salary_sum")
        ),
    )


def filter_lines_by_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Filter lines to the given materialized deliveries, pushing down file name and time predicates to skip files."""
    landed_micros = unix_micros("landed_at")
    min_micros, max_micros = deliveries.select(
        F.min(landed_micros), F.max(landed_micros)
    ).first()
    time_range = [
        timestamp_micros(lit(bound).cast("bigint"))
        for bound in (min_micros, max_micros)
    ]
    return filter_by_keys(
        lines.filter(col("landed_at").between(*time_range)), deliveries, DELIVERY_KEY
    )


def _find_new_deliveries(deliveries: DataFrame, table: DeltaTable) -> DataFrame:
    incoming = deliveries.select(*DELIVERY_KEY).distinct()
    return materialize(
        incoming.join(table.stored_rows(), DELIVERY_KEY, "left_anti")
        if table.exists()
        else incoming
    )


def read_salary_totals(
    spark: SparkSession, path: str, min_count: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Read the salary totals, adding the mean for countries with at least ``min_count`` salaries."""
    mean = when(col("n") >= min_count, col("salary_sum") / col("n"))
    return (
        DeltaTable(spark, path)
        .summary()
        .select(*_TOTALS_COLUMNS, mean.alias("avg_salary"))
    )


def upsert_responses(responses: DataFrame, output: str) -> None:
    """Upsert responses into the table read by ``read_current_responses``.

    The latest submission always takes precedence, so batches can arrive out of order or be
    replayed. Each batch is appended, and compacted only with batches of similar size.
    """
    DeltaTable(responses.sparkSession, output, latest_responses).append(responses)


def read_current_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest responses from an upserted table, excluding superseded ones."""
    return latest_responses(DeltaTable(spark, path).stored_rows())


def split_by_arrival_time(responses: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of responses into ``num_batches`` equal-length ``received_at`` intervals."""
    received_at = col("received_at")
    min_ts, max_ts = responses.select(
        unix_micros(F.min(received_at)), unix_micros(F.max(received_at))
    ).first()
    if min_ts is None:
        return [responses]
    bounds = [
        timestamp_micros(lit(min_ts + (max_ts + 1 - min_ts) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    return [
        responses.filter((received_at >= start) & (received_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]
