"""Edge-case tests shared by all per-document operators."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spanloom.llm import tasks
from spanloom.llm.language import fit_language_model, identify_languages
from spanloom.llm.licenses import scan_licenses
from spanloom.llm.main_text import extract_main_text
from spanloom.llm.quality import clean_lines
from spanloom.llm.secret_scan import find_secrets
from spanloom.llm.sentence_pieces import encode_pieces
from spanloom.llm.simhash import with_fingerprints
from spanloom.llm.tables import SENTENCE_PIECE_FILE, tokenizer_path
from spanloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose

OPERATORS = {
    "secrets": lambda _: find_secrets,
    "main_text": lambda _: lambda df, text: extract_main_text(df, text),
    "language": lambda train_df: partial(
        identify_languages, model=fit_language_model(train_df, language=F.lit("en"))
    ),
    "pieces": lambda _: partial(
        encode_pieces, model_file=tokenizer_path(SENTENCE_PIECE_FILE), decode_back=True
    ),
    "fingerprints": lambda _: with_fingerprints,
    "quality": lambda _: clean_lines,
    "licenses": lambda _: scan_licenses,
    "toxicity": lambda train_df: partial(
        score_toxicity,
        model=fit_toxicity_model(
            train_df, train_df.selectExpr("doc_id", "doc_id % 2 AS toxic")
        ),
    ),
}


@pytest.fixture(scope="module", params=OPERATORS)
def operator(spark, request):
    return partial(
        OPERATORS[request.param](
            documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(20))])
        ),
        text="body",
    )


def test_preserves_rows_and_output_depends_only_on_text(spark, operator):
    texts = [*EDGE_CASE_TEXTS, prose(0, words=60_000)]
    rows = [(None, text and text.encode()) for text in texts if text != ""] + [
        (7, b""),
        (7, b"bad \xff byte"),
    ] * 2
    df = spark.createDataFrame(rows, "doc_id bigint, body binary").withColumn(
        "body", F.col("body").cast("string")
    )
    df = df.withColumn("digest", F.md5("body")).coalesce(2)
    baseline_df = operator(df)
    added_cols = baseline_df.columns[len(df.columns) :]
    results = baseline_df.drop("body").collect()
    results_by_digest = {
        row.digest: [row[name] for name in added_cols] for row in results
    }
    assert len(results) == len(rows)
    assert (
        results_by_digest[None] == results_by_digest["d41d8cd98f00b204e9800998ecf8427e"]
    )

    passthrough_cols = [
        "_record",
        "_text",
        "_words",
        "_lines",
        "_windows",
        "label",
        "x",
        "a.b",
    ]
    collision_df = operator(
        df.select(
            "*",
            *(
                F.lit("mine").alias(name)
                for name in [*map(str.upper, added_cols), *passthrough_cols]
            ),
        )
    )
    assert collision_df.columns == [*df.columns, *passthrough_cols, *added_cols]
    for row in collision_df.drop("body").collect():
        assert [row[name] for name in added_cols] == results_by_digest[row.digest]
        assert {row[name] for name in passthrough_cols} == {"mine"}


def test_empty_input_returns_no_rows(spark, operator):
    assert (
        operator(spark.createDataFrame([], "body string").coalesce(1)).collect() == []
    )


def test_filtered_plan_has_no_shuffle_or_duplicate_udf_evaluation(spark, operator):
    result_df = operator(spark.range(3).selectExpr("CAST(id AS string) AS body"))
    plan = (
        result_df.filter(F.col(result_df.columns[-1]).isNotNull())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1


def test_iter_slices_preserves_rows_and_bounds_slice_size(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = ["abc", None, "", "x" * 50, "de", "fghij", "klmno", "p"]
    chunks = [
        chunk.to_pylist()
        for chunk in tasks.iter_slices([pa.array([], pa.string()), pa.array(texts)])
    ]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in chunks)
