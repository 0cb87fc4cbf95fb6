"""Tests that partitioned writes avoid a sort, regardless of how the SparkSession was configured."""

from unittest import mock

from pyspark.sql import DataFrameWriter

from tallyloom.jobs import intake
from tallyloom.session import session_settings
from tallyloom.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_same_rows, make_lines_df

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_long_table_uses_concurrent_writers_in_default_session(spark, tmp_path):
    codebook = [
        ("tools", 0, "Tools", "work", "multi"),
        ("age", 1, "Age", "person", "single"),
    ]
    fields = create_local_df(spark, codebook, SCHEMAS["survey_fields"])
    original_save = DataFrameWriter.save
    writer_limits = []

    def save_spy(writer: DataFrameWriter) -> None:
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_SETTING)))
        original_save(writer)

    with session_settings(spark, {MAX_WRITERS_SETTING: "0"}), mock.patch.object(
        DataFrameWriter, "save", save_spy
    ):
        spark.conf.unset(MAX_WRITERS_SETTING)
        table = intake.answers_long_table(
            make_lines_df(spark, ["Go; C,30"]), fields, str(tmp_path)
        )
        assert spark.conf.get(MAX_WRITERS_SETTING, None) is None
    assert len(writer_limits) == 1 and writer_limits[0] > len(codebook)
    assert_same_rows(
        table.select("section_name", "answer"),
        [("work", "Go"), ("work", "C"), ("person", "30")],
    )
