"""Read the Parquet tables in a survey data directory and write job output tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.session import concurrent_output_writers
from tallyloom.sources.filesystem import is_complete, require_replaceable

SCHEMAS = {
    "survey_lines": "file_name string, line_no bigint, landed_at timestamp, line string",
    "survey_responses": (
        "response_id bigint, respondent_id bigint, wave int, submitted_at timestamp, received_at timestamp, "
        "professional string, country string, education string, major string, years_coding int, "
        "languages string, wanted_languages string, ides string, parents_education string, salary string"
    ),
    "survey_fields": "field_name string, field_no int, header_text string, section_name string, kind string",
    "survey_choices": "field_name string, choice string, choice_no int",
    "country_profiles": "country string, world_region string, price_level double",
    "population_margins": "field_name string, choice string, developers bigint",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses from the online form."""
    return read_table(spark, data_dir, "survey_responses")


def read_repartitioned_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the responses, repartitioning if needed to split multi-select answers in parallel."""
    return ensure_parallelism(read_responses(spark, data_dir))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV lines, repartitioning if needed to parse them in parallel."""
    return ensure_parallelism(read_table(spark, data_dir, "survey_lines"))


def read_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the codebook, which has one row per CSV field."""
    return read_table(spark, data_dir, "survey_fields")


def read_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the answer choices for each closed-ended question."""
    return read_table(spark, data_dir, "survey_choices")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it would leave at least half the cores idle; otherwise return it unchanged.

    Spark sizes input splits by compressed bytes, which underestimates the work for highly compressed text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small local relation. Unlike a list-backed DataFrame, it needs no Python worker and has a known size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites complete or partial output from previous runs at ``path``."""
    require_replaceable(df, path)
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("path", path)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back.

    Partial output from a failed or interrupted run is always overwritten; a complete table requires ``replace``.
    """
    spark = df.sparkSession
    writer = (
        overwrite_writer(df, path)
        if replace or not is_complete(spark, path)
        else df.write.option("path", path)
    )
    with concurrent_output_writers(spark):
        writer.partitionBy(*partition_by).format("parquet").save()
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
