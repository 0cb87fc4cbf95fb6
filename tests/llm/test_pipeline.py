from collections import Counter

import corpus_pipeline
from tallyloom.llm.tables import SCHEMAS
from tallyloom.sources.tables import create_local_df, table_path
from tallyloom.workspace import materialize
from tests.llm.corpus import edge_case_documents, generate_text


def write_corpus(spark, data_dir, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            table_path(str(data_dir), name)
        )
    return str(data_dir)


def run_stages(spark, docs, data_dir: str) -> dict[str, list]:
    columns, results = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = {n: generate_text(n, 80) for n in range(200)}
    # The email address and spam text are synthetic.
    texts[0] += " someone@example.com"
    texts |= {200: texts[1], 201: texts[2] + " w1"} | {
        n: "BUY!!! " * n for n in range(202, 260)
    }
    rows = [
        (n, text, "en", "web" if n % 5 else "books", len(text))
        for n, text in texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, labels=[(n, int(n < 202), 0) for n in range(0, 260, 2)]
    )
    results = run_stages(
        spark, create_local_df(spark, rows, SCHEMAS["documents"]), data_dir
    )

    assert sorted(row.doc_id for row in results["quality"]) == list(range(202))
    assert sorted(row.doc_id for row in results["near_duplicates"]) == list(range(200))
    redacted_texts = {
        n: texts[n].replace("someone@example.com", "[EMAIL]") for n in range(200)
    }
    assert {row.doc_id: row.text for row in results["personal_data"]} == redacted_texts
    assert all(row.n_chars == len(row.text) for row in results["mixing"])
    assert Counter(row.source for row in results["mixing"]) == {"books": 40, "web": 128}
    assert {row.doc_id for row in results["packing"]} == {
        row.doc_id for row in results["mixing"]
    }


def test_handles_edge_case_rows_without_labels(spark, tmp_path):
    results = run_stages(
        spark, edge_case_documents(spark), write_corpus(spark, tmp_path, labels=[])
    )
    assert [
        len(results[name]) for name in ("quality", "near_duplicates", "personal_data")
    ] == [14, 12, 12]
    assert (
        sum(segment.start == 0 for segment in results["packing"])
        == len(results["mixing"])
        > 0
    )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )
