"""Test helpers for comparing results and building small input datasets."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyloom.layout import FIELD_COUNT, FIELD_POSITIONS, HEADER_TEXTS
from tallyloom.operators.joins import BROADCAST_SETTING
from tallyloom.sources import filesystem
from tallyloom.sources.tables import SCHEMAS, create_local_df

START = datetime(2024, 2, 1, tzinfo=UTC)
HEADER = ",".join(
    HEADER_TEXTS.get(position, f"col{position}") for position in range(FIELD_COUNT)
)
RESPONSE_COLUMNS = [
    column.split()[0] for column in SCHEMAS["survey_responses"].split(", ")
]

# Disable partition coalescing and broadcast joins so small inputs execute like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
}

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def csv_line(
    at: dict[int, str] | None = None, width: int = FIELD_COUNT, **named: str
) -> str:
    """Build a correctly quoted CSV line from the given fields, filling the rest with ``NA``."""
    values = {FIELD_POSITIONS[name]: value for name, value in named.items()} | (
        at or {}
    )
    return ",".join(
        quote_csv_field(values.get(position, "NA")) for position in range(width)
    )


def quote_csv_field(value: str) -> str:
    return (
        '"' + value.replace('"', '""') + '"' if "," in value or '"' in value else value
    )


def write_csv_folder(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text("".join(line + "\n" for line in lines))
    return str(folder)


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return (
        df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def read_result_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under ``folder``, in path order."""
    return [
        line
        for path in sorted(folder.rglob("part-*"))
        for line in path.read_text().splitlines()
    ]


def make_lines_df(
    spark: SparkSession,
    lines: Iterable[str],
    file_name: str = "a.csv",
    landed_at: datetime = START,
):
    rows = [
        (file_name, line_number, landed_at, line)
        for line_number, line in enumerate(lines, start=1)
    ]
    return create_local_df(spark, rows, SCHEMAS["survey_lines"])


def make_response(response_id: int, **answers) -> tuple:
    """Build a response row, defaulting to wave 2024, ``received_at`` in ID order and null for other columns."""
    row = {
        "response_id": response_id,
        "wave": 2024,
        "received_at": START + timedelta(seconds=response_id),
    } | answers
    assert set(row) <= set(RESPONSE_COLUMNS)
    return tuple(row.get(column) for column in RESPONSE_COLUMNS)


def make_responses_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(rows), SCHEMAS["survey_responses"])


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``df`` match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(dtype, dtype.lower()) for dtype in map(str, result.types)
        ]
        expected_dtypes = list(zip(result.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df, result.fetchall())


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before the ``number``-th manifest is published, or just after if ``after`` is set."""
    original_publish = filesystem.publish_text
    commit_counter = count(1)

    def publish_with_failure(*args) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_publish(*args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(filesystem, "publish_text", publish_with_failure):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and count input (``read``), shuffle write (``shuffled``) and shuffle read (``fetched``) rows."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    metrics = Counter()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                fetched=stage.shuffleReadRecords(),
            )
    return metrics


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    exact_key = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in non_floats
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b
