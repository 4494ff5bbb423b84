import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spanloom.llm.tables import TABLE_SCHEMAS
from tests.llm.texts import prose

# The insult and the password are made up for the test.
INSULT, LEAK = "blorgface", "password=Summer2019x"
CONFLICTING_COLUMNS = ("score", "rejected", "secrets", "fingerprint", "doc", "length")


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    doc_ids = list(range(150))
    texts = [
        f"{prose(doc_id)} {INSULT if doc_id % 3 == 0 else ''}" for doc_id in doc_ids
    ]
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": texts, "lang": ["en"] * 150}),
        output_dir / "documents.parquet",
    )
    toxic_labels = pa.array([int(doc_id % 3 == 0) for doc_id in doc_ids], pa.int32())
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": toxic_labels}),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def collect_stage_outputs(spark, rows, corpus_dir, output_dir):
    docs = spark.createDataFrame(
        [(doc_id, text, None, None, -1) for doc_id, text in rows],
        TABLE_SCHEMAS["documents"],
    ).coalesce(2)
    docs = input_docs = docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, corpus_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results[name] = docs.collect()
    return results


def test_each_stage_filters_or_redacts_the_expected_documents(
    spark, corpus_dir, tmp_path
):
    long_text = prose(201, 30_000)
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, prose(203)),
        (3, prose(203)),
        (4, f"{prose(204)} {LEAK} end"),
    ]
    rows += [
        (5, f"{INSULT} {prose(205)}"),
        (6, prose(206, language="ru")),
        (7, None),
        (8, ""),
        (None, prose(209)),
    ]
    results = collect_stage_outputs(spark, rows, corpus_dir, tmp_path)
    ids_by_stage = {
        name: sorted(row.doc_id or 0 for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids_by_stage["language_id"] == [0, 1, 2, 3, 3, 4, 5]
    assert ids_by_stage["toxicity"] == [0, 1, 2, 3, 3, 4]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secret_scan"]
        == sorted(set(ids_by_stage["packing"]))
        == [0, 1, 3, 4]
    )

    redacted_text = f"{prose(204)} password=[SECRET] end"
    expected = {
        1: (long_text, -1),
        3: (prose(203), -1),
        4: (redacted_text, len(redacted_text)),
        None: (prose(209), -1),
    }
    assert {
        row.doc_id: (row.text, row.n_chars) for row in results["secret_scan"]
    } == expected
    assert {
        row[name] for row in results["secret_scan"] for name in CONFLICTING_COLUMNS
    } == {"mine"}


def test_every_stage_handles_empty_input(spark, corpus_dir, tmp_path):
    assert not any(collect_stage_outputs(spark, [], corpus_dir, tmp_path).values())


def test_pipeline_deduplicates_and_retains_clean_documents(spark, data_dir, corpus):
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    texts = {corpus[doc_id]["text"] for doc_id in packed_ids}
    assert len(texts) == len(packed_ids)
    assert (
        np.mean(
            [
                row["text"] in texts
                for row in corpus.values()
                if row.get("quality") and not row["toxic"]
            ]
        )
        > 0.97
    )
    assert (
        np.mean(
            [doc_id in packed_ids for doc_id, row in corpus.items() if row.get("toxic")]
        )
        < 0.2
    )
