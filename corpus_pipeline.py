"""Convert raw documents to packed training sequences: ``python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory whose labelled rows train the classifiers. Every stage except the last preserves its input columns,
regardless of their names, and returns empty output for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.llm.language import identify_languages
from spanloom.llm.queries import language_model, packing_manifest, toxicity_model
from spanloom.llm.secret_scan import find_secrets
from spanloom.llm.simhash import drop_near_duplicates
from spanloom.llm.tables import read_corpus
from spanloom.llm.toxicity import score_toxicity
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.plans.scratch import materialize
from spanloom.session import get_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text matches no corpus language, is null, or contains no letters."""
    return (
        identify_languages(_wrap_documents(docs), language_model(spark, sf_dir))
        .filter(~F.col("rejected"))
        .select("doc.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Null text is scored as an empty string."""
    return (
        score_toxicity(_wrap_documents(docs), toxicity_model(spark, sf_dir))
        .filter(~F.col("rejected"))
        .select("doc.*")
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID per group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets and update ``n_chars``. Documents with no secrets or null text pass through unchanged."""
    text = F.coalesce("masked_text", "text")
    n_chars = F.coalesce(F.length("masked_text"), "doc.n_chars")
    masked_doc = F.col("doc").withField("text", text).withField("n_chars", n_chars)
    return (
        find_secrets(_wrap_documents(docs))
        .select(masked_doc.alias("doc"))
        .select("doc.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per segment. Null text yields only an EOS token."""
    return packing_manifest(repartition_for_parallelism(docs))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mask and pack the documents of a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``text``, so that operators cannot overwrite the input columns."""
    return repartition_for_parallelism(docs).select(F.struct("*").alias("doc"), "text")


if __name__ == "__main__":
    main()
