"""Queries that run each operator over its full input table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.llm.columns import text_or_empty
from spanloom.llm.language import LanguageModel, fit_language_model, identify_languages
from spanloom.llm.licenses import scan_licenses
from spanloom.llm.main_text import extract_main_text
from spanloom.llm.packing import pack_pieces, tokenize_into_pieces
from spanloom.llm.quality import clean_lines
from spanloom.llm.secret_scan import SECRET_KINDS, SECRET_PATTERNS, find_secrets
from spanloom.llm.sentence_pieces import encode_pieces
from spanloom.llm.simhash import near_duplicates
from spanloom.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    read_corpus,
    read_repartitioned,
    tokenizer_path,
)
from spanloom.llm.top_k import quantize, top_inner_products
from spanloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

# Holdout predicates: matching documents are excluded from each classifier's training set and used for evaluation.
LANGUAGE_HOLDOUT = "crc32(CAST(doc_id AS string)) % 4 = 2"
TOXICITY_HOLDOUT = "crc32(CAST(doc_id AS string)) % 5 = 0"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches.

    A fixed-pattern span covers the full match, so an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        start = F.coalesce(secret["match_start"], secret["start"])
        rank = F.array_position(F.lit(list(SECRET_KINDS)), secret["kind"])
        return F.struct(
            *alias_columns(
                start=start, rank=rank, end=secret["end"], kind=secret["kind"]
            )
        )

    def format_spans(secrets: Column) -> Column:
        sorted_spans = F.sort_array(F.transform(secrets, to_sortable_span))
        return F.array_join(
            F.transform(
                sorted_spans,
                lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
            ),
            ",",
        )

    counts = (
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in SECRET_PATTERNS
    )
    summary_cols = alias_columns(
        base_sha256=F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256),
        spans=format_spans(F.col("secrets")),
    )
    min_guess_bits = F.array_min("secrets.guess_bits").alias("min_guess_bits")
    return find_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", *counts, *summary_cols, min_guess_bits
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by quantised inner product, excluding itself."""
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_manifest(_read_documents(spark, data_dir))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles_df = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, flagging documents that are too far from all known languages."""
    predictions_df = identify_languages(
        _read_documents(spark, data_dir), language_model(spark, data_dir)
    )
    return predictions_df.select(
        "doc_id",
        F.expr(LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        _read_documents(spark, data_dir),
        tokenizer_path(SENTENCE_PIECE_FILE),
        decode_back=True,
    )
    checks = alias_columns(
        n_tokens=F.size("ids").cast("bigint"),
        round_trip=F.col("decoded") == text_or_empty("text"),
    )
    return encoded_df.select("doc_id", "ids", *checks)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its connected component (Hamming distance <= 4)."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, the fraction removed by line filtering, and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    cleaned_df = clean_lines(_read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "lost_share",
        _to_comma_separated("broken_rules"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their strictest terms, and the matching sentences."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    return licenses_df.select(
        "doc_id",
        _to_comma_separated("licenses"),
        "license_terms",
        _to_comma_separated("license_sentences"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    held_out, predicted = alias_columns(
        held_out=F.expr(TOXICITY_HOLDOUT), predicted=F.col("rejected").cast("int")
    )
    return scored_df.select("doc_id", held_out, "score", predicted)


def language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    """Fit a language identification model on the corpus documents, excluding the holdout set."""
    return fit_language_model(
        read_corpus(spark, corpus_dir, "documents").filter(~F.expr(LANGUAGE_HOLDOUT))
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the labelled corpus documents, excluding the holdout set."""
    train_labels_df = read_corpus(spark, corpus_dir, "labels").filter(
        ~F.expr(TOXICITY_HOLDOUT)
    )
    return fit_toxicity_model(
        read_corpus(spark, corpus_dir, "documents"), train_labels_df
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents, replacing each piece's ids with a checksum to avoid storing or shuffling tokens."""
    pieces_df = tokenize_into_pieces(
        documents, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "documents")


def _to_comma_separated(col_name: str) -> Column:
    return F.array_join(col_name, ",").alias(col_name)
