import pytest

from tallyloom.llm.__main__ import main


def test_writes_query_result_to_parquet(spark, small_dir, tmp_path):
    main(["license_notices", small_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_rejects_output_path_inside_corpus(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        main(["license_notices", str(tmp_path), str(tmp_path / "documents.parquet")])
