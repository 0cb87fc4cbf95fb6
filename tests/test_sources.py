"""Tests for readers, writers and the snapshot table."""

import gzip
import itertools
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, desc, lit

from tallyloom.plans import basics
from tallyloom.session import session_settings
from tallyloom.sources.csv_files import (
    CsvOptions,
    read_delivered_lines,
    scan_csv,
    write_csv,
)
from tallyloom.sources.deltas import DeltaTable
from tallyloom.sources.filesystem import publish_text, read_text
from tallyloom.sources.results import read_results, write_results
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.tables import create_local_df, write_table
from tallyloom.workspace import collect_bounded, shared_folder
from tests import plain
from tests.support import assert_same_rows, write_csv_folder, read_result_lines


def test_scan_csv_reads_every_field(spark, data_dir):
    assert_same_rows(
        basics.scan_csv(spark, data_dir), map(tuple, plain.read_parsed_lines(data_dir))
    )


def test_scan_csv_handles_crlf_bom_and_gzip(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeff"x, y","say ""hi"", ok",\r\nshort\r\n\r\n'.encode()
    )
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"1,2,3,extra"))
    expected = [("x, y", 'say "hi", ok', ""), ("short", "", ""), ("1", "2", "3")]
    assert_same_rows(scan_csv(spark, str(tmp_path), CsvOptions(width=3)), expected)


def test_scan_csv_handles_backslash_escapes_when_enabled(spark, tmp_path):
    # Synthetic data: the first line is valid only with backslash escapes, and the second only without.
    source = write_csv_folder(
        tmp_path, {"a.csv": ['"a \\"q\\", ""r""",b\\', '"open\\",x', "plain,"]}
    )
    assert_same_rows(
        scan_csv(spark, source, CsvOptions(width=2)), [("open\\", "x"), ("plain", "")]
    )
    escaped_df = scan_csv(spark, source, CsvOptions(width=2, backslash_escapes=True))
    assert_same_rows(escaped_df, [('a "q", "r"', "b\\"), ("plain", "")])
    with pytest.raises(PySparkException, match="wrongly quoted"):
        scan_csv(
            spark, source, CsvOptions(width=2, backslash_escapes=True, strict=True)
        ).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "big ü+%20.csv": [f"line {n}" if n % 7 else "" for n in range(1, 900)],
        "small.csv": ["only"],
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_delivered_lines(spark, write_csv_folder(tmp_path, files)).drop(
            "landed_at"
        )
    assert_same_rows(
        lines_df,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_csv_round_trip_preserves_all_strings(spark, tmp_path):
    texts = [
        "".join(chars)
        for size in range(4)
        for chars in itertools.product(' ",\\\n\r\t#a\x00\ufeff', repeat=size)
    ]
    rows = [
        (row_id, text, text) for row_id, text in enumerate([*texts, "NA", "null", "😀"])
    ]
    assert_same_rows(
        write_csv(
            create_local_df(spark, rows, "id int, a string, b string"), str(tmp_path)
        ),
        rows,
    )


def test_multi_file_results_are_ordered_by_file_name(spark, tmp_path):
    key_col = concat(lit(" k\t"), "id")
    value_col = col("id") * 2
    pairs_df = spark.range(500, numPartitions=5).select(
        key_col.alias("key"), value_col.alias("n")
    )
    write_results(pairs_df, str(tmp_path), [desc("n")], files=12)
    assert len(list(tmp_path.glob("part-*"))) == 12
    assert read_result_lines(tmp_path) == [
        f" k\t{n}\t{2 * n}" for n in reversed(range(500))
    ]
    assert_same_rows(
        read_results(spark, str(tmp_path)),
        [("", 500 - n, f" k\t{n}", str(2 * n)) for n in range(500)],
    )


def test_write_table_rejects_implicit_overwrite_and_overwriting_its_input(
    spark, tmp_path
):
    stored_df = write_table(spark.range(3), str(tmp_path / "a table"))
    with pytest.raises(ValueError, match="overlap"):
        write_table(stored_df.filter("id > 0"), str(tmp_path / "a table"), replace=True)
    with pytest.raises(PySparkException, match="already exists"):
        write_table(spark.range(1), str(tmp_path / "a table"))
    assert stored_df.count() == 3


def test_failed_or_interrupted_write_can_be_retried(spark, tmp_path):
    with pytest.raises(PySparkException):
        write_table(
            spark.range(3).filter(assert_true(col("id") < 2).isNull()), str(tmp_path)
        )
    write_csv_folder(
        tmp_path / "_temporary" / "0" / "task_1",
        {"part-00007.parquet": ["left by a stopped run"]},
    )
    assert_same_rows(write_table(spark.range(1), str(tmp_path)), [(0,)])


def test_delta_table_limits_segment_count_and_write_amplification(spark, tmp_path):
    written_row_counts = []

    def record_row_count(df):
        written_row_counts.append(df.count())
        return df

    table = DeltaTable(spark, str(tmp_path), record_row_count)
    for row_id in range(12):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert_same_rows(table.stored_rows(), [(row_id,) for row_id in range(12)])
    assert written_row_counts == [1, 2, 3, 1, 5, 1, 2, 8, 1, 2, 3, 1]
    assert len(SnapshotTable(spark, str(tmp_path)).partitions()) == 3


def test_rerun_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for wave in (1, 2):
            df = write_table(
                spark.range(1).withColumn("wave", lit(wave)),
                str(tmp_path),
                ["wave"],
                replace=True,
            )
    assert_same_rows(df, [(0, 2)])


def test_snapshot_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="wave")
    table.replace(
        create_local_df(spark, [(1, 10), (2, 20), (3, 30)], "wave int, n int")
    )
    unaffected_files = table.read([1]).inputFiles()
    affected_waves = table.merge(
        create_local_df(spark, [(2, 21), (3, 31)], "wave int, n int"),
        lambda df: df.filter("n < 30"),
    )
    assert sorted(affected_waves) == [2, 3]
    assert_same_rows(table.read(), [(1, 10), (2, 20), (2, 21)])
    assert table.read([1]).inputFiles() == unaffected_files
    assert table.unused_folders() == []


def test_snapshot_recovers_from_failed_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.merge(spark.range(2), lambda df: df)
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(2, 4), lambda df: df.filter(assert_true(col("id") < 3).isNull())
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.merge(spark.range(2, 4), lambda df: df)
    assert_same_rows(table.read(), [(0,), (1,), (2,), (3,)])
    assert len(table.unused_folders()) == 2


def test_snapshot_removes_only_its_own_old_versions(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), keep_versions=2)
    for row_count in range(2, 6):
        previous_df = table.read()
        table.replace(spark.range(row_count))
    assert (previous_df.count(), table.read().count()) == (4, 5)
    assert sorted(
        int(folder.name.split("-")[0]) for folder in (tmp_path / "data").iterdir()
    ) == [1, 4, 5]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    publish_text(spark, str(tmp_path), "1.json", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, str(tmp_path), "1.json", "second")
    assert read_text(spark, str(tmp_path / "1.json")) == "first"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")
