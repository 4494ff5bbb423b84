"""Bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification".

Each character n-gram has an embedding. A text's embeddings are averaged and passed to a linear softmax layer, and
both are trained jointly. This handles misspelt or inflected insults, which share most n-grams with the known form.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import (
    ColumnOrName,
    with_column_computed_once,
    alias_columns,
)
from spanloom.llm.columns import text_or_empty
from spanloom.llm.draws import sample_per_label
from spanloom.llm.ngrams import NgramHasher
from spanloom.llm.tasks import annotate_texts
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.plans.scratch import materialize

NGRAMS = NgramHasher(shortest=3, longest=6, bits=21)

# Each n-gram is tested at one, two and three occurrences. The summed G statistics rarely reach the minimum by chance.
MAX_NGRAM_COUNT = 3
MIN_G_STATISTIC = 20.0
# Minimum ratio of toxic to clean frequency, since even tiny effects are significant in a large sample.
MIN_LIFT = 2
# Clauses of this many bytes rarely appear in two texts unless one was copied from the other.
MIN_CLAUSE_BYTES = 20
# Number of zero vectors included in each text's average, so a single n-gram cannot dominate a short text.
PADDING = 300

LEARNING_RATE = 0.5
REG_PARAM = 2e-6


@dataclass(frozen=True)
class SubwordVocabulary:
    """The n-gram hash buckets that have an embedding. Out-of-vocabulary n-grams are treated as zero vectors."""

    buckets: np.ndarray

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding indices of the text's n-grams and their frequencies relative to the padded total."""
        subword_ids = self._numbers.take(NGRAMS.of(text))
        unique_ids, counts = np.unique(subword_ids[subword_ids > 0], return_counts=True)
        return unique_ids.astype(np.int32) - 1, (
            counts / (len(subword_ids) + PADDING)
        ).astype(np.float32)

    @cached_property
    def _numbers(self) -> np.ndarray:
        bucket_to_id = np.zeros(NGRAMS.buckets, np.min_scalar_type(len(self.buckets)))
        bucket_to_id[self.buckets] = 1 + np.arange(len(self.buckets))
        return bucket_to_id


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and a softmax layer over the clean and toxic classes."""

    subwords: SubwordVocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        subword_indices, frequencies = self.subwords.bag(text)
        return float(
            _softmax(
                frequencies @ self.embeddings[subword_indices] @ self.weights
                + self.bias
            )[1]
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: ColumnOrName = "text",
    label: str = "toxic",
    texts_per_label: int = 10_000,
    dimensions: int = 16,
    epochs: int = 200,
) -> ToxicityModel:
    """Train on a deterministic sample of at most ``texts_per_label`` distinct, untruncated texts per label (0 and 1).

    Near-duplicates and rows without a valid label, key or text are ignored. With no training rows, the model
    classifies every text as clean. Feature selection and conversion to bags of n-grams run in Spark, so the training
    set is bounded by the sample size and the number of buckets, regardless of text length.
    """
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    sampled_labels = sample_per_label(valid_labels, "key", texts_per_label)
    texts = documents.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    labeled_texts = materialize(
        texts.join(F.broadcast(sampled_labels), "key").select("label", "text")
    ).filter(F.col("text") != "")
    examples = repartition_for_parallelism(
        materialize(
            sample_per_label(
                _drop_near_duplicates(labeled_texts), "text", texts_per_label
            )
        )
    )

    subwords = _select_informative_subwords(examples)
    bags = annotate_texts(
        examples, "text", "rows array<int>, shares array<float>", subwords.bag
    ).drop("text")
    sorted_bags = bags.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    return ToxicityModel(
        subwords, *_train(sorted_bags, len(subwords.buckets), dimensions, epochs)
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: ColumnOrName = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``rejected``, true if ``score >= threshold``.

    Null and empty texts get the same score as any text with no in-vocabulary subwords.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(document_text: str) -> tuple[float, bool]:
        score = broadcast_model.value.score(document_text)
        return score, score >= threshold

    return annotate_texts(documents, text, "score double, rejected boolean", predict)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop texts in which over a third of the clauses duplicate those of other texts with the same label.

    Otherwise, the words of a heavily duplicated toxic text would outweigh rarer insults.
    """
    clauses = F.filter(
        F.split("text", r"[.,;!?\n]"),
        lambda clause: F.octet_length(clause) >= MIN_CLAUSE_BYTES,
    )
    clause_hashes = F.array_distinct(
        F.transform(
            F.array_append(clauses, F.col("text")), lambda clause: F.xxhash64(clause)
        )
    )
    hashed_texts = sample.withColumn("draw", F.xxhash64("text"))
    occurrences = with_column_computed_once(hashed_texts, "all", clause_hashes).select(
        "*", *alias_columns(size=F.size("all"), hash=F.explode("all"))
    )
    first_occurrences = occurrences.groupBy("label", "hash").agg(
        *alias_columns(draw=F.min("draw"), size=F.min_by("size", "draw"))
    )
    originals = (
        first_occurrences.groupBy("label", "draw", "size")
        .count()
        .filter("3 * count >= 2 * size")
    )
    return hashed_texts.join(
        F.broadcast(materialize(originals)), ["label", "draw"], "left_semi"
    )


def _select_informative_subwords(examples: DataFrame) -> SubwordVocabulary:
    """Select the n-grams significantly associated with toxic texts by the G-test. The rest would only fit noise."""

    def sum_x_log_x(*values: Column) -> Column:
        return sum(value * F.log(F.greatest(value, F.lit(1))) for value in values)

    total_clean, total_toxic = map(
        F.lit,
        examples.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first(),
    )
    clean_count, toxic_count = (
        F.sum(F.when(F.col("label") == label, F.col("documents")).otherwise(0))
        for label in (0, 1)
    )
    cell_terms = sum_x_log_x(
        clean_count,
        toxic_count,
        total_clean - clean_count,
        total_toxic - toxic_count,
        total_clean + total_toxic,
    )
    marginal_terms = sum_x_log_x(
        clean_count + toxic_count,
        total_clean + total_toxic - clean_count - toxic_count,
        total_clean,
        total_toxic,
    )
    grouped_frequencies = NGRAMS.document_frequencies(
        examples, MAX_NGRAM_COUNT
    ).groupBy("bucket", "times")
    g_statistic = F.when(
        toxic_count * total_clean >= MIN_LIFT * clean_count * total_toxic,
        2 * (cell_terms - marginal_terms),
    )
    bucket_scores = (
        grouped_frequencies.agg(g_statistic.alias("g"))
        .groupBy("bucket")
        .agg(F.sum("g").alias("evidence"))
    )
    significant_buckets = bucket_scores.filter(
        F.col("evidence") >= MIN_G_STATISTIC
    ).select("bucket")
    return SubwordVocabulary(
        np.sort(significant_buckets.toArrow()["bucket"].to_numpy())
    )


def _train(
    bags: pa.Table, vocab_size: int, dimensions: int, epochs: int
) -> list[np.ndarray]:
    """Minimise cross-entropy with Adam. A penalty on each embedding's norm shrinks unneeded ones towards zero."""
    labels = bags["label"].to_numpy()
    embeddings = np.zeros((vocab_size, dimensions))
    weights = np.random.default_rng(0).normal(size=(dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) + [2.0, 1.0])
    parameters = [embeddings, weights, bias]
    if not vocab_size:
        return parameters

    example_indices = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["rows"]).to_numpy()
    )
    subword_indices, frequencies = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("rows", "shares")
    )
    subword_indices, one_hot_labels = subword_indices.astype(np.intp), np.eye(2)[labels]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for epoch in range(1, epochs + 1):
        # Averaging commutes with the linear layer, and is cheaper over two logits than over all dimensions.
        logits = [
            np.bincount(
                example_indices, frequencies * logit[subword_indices], len(labels)
            )
            for logit in (embeddings @ weights).T
        ]
        errors = (_softmax(np.column_stack(logits) + bias) - one_hot_labels) / len(
            labels
        )
        subword_logit_grads = np.column_stack(
            [
                np.bincount(
                    subword_indices, frequencies * error[example_indices], vocab_size
                )
                for error in errors.T
            ]
        )
        penalty_grads = embeddings / (
            np.linalg.norm(embeddings, axis=1, keepdims=True) + 0.01
        )
        gradients = [
            subword_logit_grads @ weights.T + REG_PARAM * penalty_grads,
            embeddings.T @ subword_logit_grads + REG_PARAM * weights,
            errors.sum(0),
        ]
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            step = (
                first_moment
                / (1 - 0.9**epoch)
                / (np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-12)
            )
            parameter -= LEARNING_RATE * (1 - epoch / (epochs + 1)) * step
    return parameters


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
