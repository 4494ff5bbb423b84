"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of character n-grams. Training examples are clustered per
language, so a language written in several styles or scripts gets a centroid for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, to_column, alias_columns
from spanloom.llm.columns import text_or_empty
from spanloom.llm.draws import with_rank
from spanloom.llm.ngrams import NgramHasher
from spanloom.llm.tasks import annotate_texts, map_batches
from spanloom.plans.scratch import materialize

UNDETERMINED = "und"
NGRAMS = NgramHasher(shortest=2, longest=3, bits=14)

# Caps the model broadcast to each executor at 128 MB.
MAX_CENTROIDS = 2_048
MIN_CLUSTER_SIZE = 10
CLUSTERING_PASSES = 8

# Number of smallest shingle hashes kept per text (bottom-k MinHash) for near-duplicate detection.
SKETCH_SIZE = 16
# One byte per letter or word boundary. Like the model, it ignores case, digits and punctuation.
_LETTER_BIGRAMS = NgramHasher(shortest=2, longest=2, bits=8)
# Must be a multiple of 8. Two texts rarely share a shingle this long unless one was copied from the other.
_SHINGLE_CHARS = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid language classifier. Column ``i`` of ``centroids`` corresponds to ``languages[i]``.

    Short texts lie further from their centroid than long ones. ``scatter[i]`` is the text length, in n-grams, at
    which the typical angle between centroid ``i`` and its texts is 45 degrees.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    scatter: tuple[float, ...]

    def classify(self, text: str, min_closeness: float) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and whether the text is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets, weights, num_ngrams = _tfidf_vector(text, self.idf)
        similarities = weights @ self.centroids.take(buckets, axis=0)
        nearest = int(similarities.argmax())
        similarity = min(float(similarities[nearest]), 1.0)
        expected = (1 + self.scatter[nearest] / num_ngrams) ** -0.5
        return (
            self.languages[nearest],
            similarity,
            similarity <= min_closeness * expected,
        )


def fit_language_model(
    examples: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    centroids_per_language: int = 4,
    texts_per_language: int = 1_000,
) -> LanguageModel:
    """Fit a model on labelled rows whose text contains a letter. If there are none, the model rejects all texts.

    Document frequencies are computed over all such rows; later steps count each group of exact or near duplicates once.
    Each language is clustered in a single task, on a deterministic sample of at most ``texts_per_language`` full texts.
    Scatter is measured on all texts. Raises ``ValueError`` if more than ``MAX_CENTROIDS`` centroids are requested.
    """
    labelled = examples.select(
        to_column(language).cast("string").alias("label"),
        text_or_empty(text).alias("text"),
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    num_languages, num_documents = (
        labelled.groupBy("label").count().agg(F.count("*"), F.sum("count")).first()
    )
    if not num_languages:
        return LanguageModel(
            np.ones(NGRAMS.buckets, np.float32),
            np.zeros((NGRAMS.buckets, 0), np.float32),
            (),
            (),
        )
    if num_languages * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(
            f"{num_languages} languages would need more than {MAX_CENTROIDS} centroids"
        )

    bucket_counts = NGRAMS.document_frequencies(
        labelled.withColumn("label", F.lit(0))
    ).toArrow()
    document_frequencies = np.zeros(NGRAMS.buckets)
    document_frequencies[bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "documents"
    ].to_numpy()
    idf = (1 + np.log((1 + num_documents) / (1 + document_frequencies))).astype(
        np.float32
    )

    def cluster_language(vectors: pa.Table) -> pa.Table:
        return _spherical_kmeans(vectors.sort_by("draw"), centroids_per_language)

    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    deduped_keys = materialize(_drop_near_duplicates(hashed))
    sampled_keys = with_rank(deduped_keys, "label").filter(
        F.col("rank") < texts_per_language
    )
    sample = hashed.join(
        F.broadcast(sampled_keys), ["label", "draw"], "left_semi"
    ).distinct()
    vector_schema = "buckets array<int>, weights array<float>, size bigint"
    vectors = annotate_texts(
        sample, "text", vector_schema, lambda doc: _tfidf_vector(doc, idf)
    ).drop("text")
    cluster_schema = (
        "label string, centroid array<float>, length double, members array<bigint>"
    )
    clusters = (
        vectors.groupBy("label")
        .applyInArrow(cluster_language, cluster_schema)
        .toArrow()
        .sort_by("label")
    )
    centroids = np.column_stack(clusters["centroid"].to_numpy())
    scatter = _median_scatter(
        hashed, deduped_keys, idf, centroids, clusters.drop_columns("centroid")
    )
    return LanguageModel(idf, centroids, tuple(clusters["label"].to_pylist()), scatter)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    text: ColumnOrName = "text",
    min_closeness: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred`` (the nearest centroid's language), ``score`` (its cosine similarity) and ``rejected``.

    A text is rejected if its score is at most ``min_closeness`` times the expected score for its length and language,
    which indicates an unknown language or non-prose content. Null texts and texts without letters are rejected as
    ``und`` with a score of 0. Ties are broken by language sort order. Texts are never truncated.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return annotate_texts(
        documents,
        text,
        schema,
        lambda doc: broadcast_model.value.classify(doc, min_closeness),
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    ngrams = NGRAMS.of(text)
    buckets, counts = np.unique(ngrams.view(np.int32), return_counts=True)
    weights = np.sqrt(counts.astype(np.float32)) * idf.take(buckets)
    return buckets, weights / np.linalg.norm(weights), len(ngrams)


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``label`` and ``draw`` for texts sharing at most a third of their sketch with lower-``draw`` texts.

    Duplicates coincide with their own centroid, so a large group of them would make all other texts look like outliers.
    """
    sketches = annotate_texts(
        texts, "text", "sketch array<bigint>", lambda doc: (_minhash_sketch(doc),)
    )
    shingles = sketches.select(
        "label", "draw", *alias_columns(size=F.size("sketch"), hash=F.explode("sketch"))
    )
    first_seen = shingles.groupBy("label", "hash").agg(
        *alias_columns(draw=F.min("draw"), size=F.min_by("size", "draw"))
    )
    return (
        first_seen.groupBy("label", "draw", "size")
        .count()
        .filter("3 * count >= 2 * size")
        .select("label", "draw")
    )


def _minhash_sketch(text: str) -> np.ndarray:
    """Return the smallest distinct shingle hashes of the full text. Short texts are padded to one shingle."""
    letters = _LETTER_BIGRAMS.of(text).astype(np.uint8).tobytes().ljust(_SHINGLE_CHARS)
    byte_windows = np.ndarray(len(letters) - 7, "<u8", letters, strides=1)
    hashes = np.zeros(len(letters) - _SHINGLE_CHARS + 1, np.uint64)
    for start in range(0, _SHINGLE_CHARS, 8):
        hashes = (
            hashes ^ (hashes >> 32) ^ byte_windows[start : start + len(hashes)]
        ) * _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])][:SKETCH_SIZE].astype(
        np.int64
    )


def _median_scatter(
    texts: DataFrame,
    deduped_keys: DataFrame,
    idf: np.ndarray,
    centroids: np.ndarray,
    clusters: pa.Table,
) -> tuple[float, ...]:
    """Compute each centroid's median scatter over the deduplicated texts of its language that are assigned to it."""
    languages = clusters["label"].to_numpy()
    norms = clusters["length"].to_numpy()
    ids_by_label = {
        label: np.flatnonzero(languages == label) for label in set(languages)
    }
    members = enumerate(clusters["members"].to_pylist())
    assignments = {
        (languages[index], text_hash): index
        for index, text_hashes in members
        for text_hash in text_hashes
    }
    broadcast_clusters = texts.sparkSession.sparkContext.broadcast(
        (centroids, assignments)
    )

    def compute_scatter(label: str, text_hash: int, text: str) -> tuple[int, float]:
        centroid_matrix, cluster_by_key = broadcast_clusters.value
        buckets, weights, num_ngrams = _tfidf_vector(text, idf)
        similarities = weights @ centroid_matrix.take(buckets, axis=0)
        assigned = cluster_by_key.get((label, text_hash))
        nearest = (
            int(ids_by_label[label][similarities[ids_by_label[label]].argmax()])
            if assigned is None
            else assigned
        )
        similarity = float(similarities[nearest])
        if assigned is not None:
            # Leave-one-out: exclude a training text from its own centroid so it is scored like an unseen text.
            dot_with_sum = similarity * norms[assigned]
            similarity = (dot_with_sum - 1) / max(
                norms[assigned] ** 2 - 2 * dot_with_sum + 1, 1
            ) ** 0.5
        return nearest, (min(max(similarity, 0.01), 1.0) ** -2 - 1) * num_ngrams

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(
                batch["label"].to_pylist(), batch["draw"].to_pylist(), batch["text"]
            )
            nearest, scatter = zip(
                *(
                    compute_scatter(label, text_hash, doc.as_py())
                    for label, text_hash, doc in rows
                )
            )
            yield pa.record_batch(
                dict(
                    label=batch["label"],
                    draw=batch["draw"],
                    nearest=nearest,
                    scatter=scatter,
                )
            )

    scored = map_batches(
        texts,
        "label string, draw bigint, nearest bigint, scatter double",
        score_batches,
    )
    per_text = scored.groupBy("label", "draw").agg(
        *alias_columns(nearest=F.min("nearest"), scatter=F.min("scatter"))
    )
    # The median stores a count per distinct value. Rounding to 0.1% steps bounds that state regardless of row count.
    median = F.expm1(F.median(F.round(F.log1p("scatter"), 3)))
    medians = dict(
        per_text.join(deduped_keys, ["label", "draw"], "left_semi")
        .groupBy("nearest")
        .agg(median)
        .collect()
    )
    return tuple(medians[cluster_id] for cluster_id in range(len(languages)))


def _spherical_kmeans(vectors: pa.Table, max_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's randomly ordered sample, reassigning points in undersized clusters."""
    points = np.zeros((len(vectors), NGRAMS.buckets), np.float32)
    for point, buckets, weights in zip(
        points, vectors["buckets"].to_numpy(), vectors["weights"].to_numpy()
    ):
        point[buckets] = weights

    centroids = _kmeans_plus_plus_init(points, max_clusters)
    for _ in range(CLUSTERING_PASSES):
        similarities = points @ centroids.T
        cluster_sizes = np.bincount(
            similarities.argmax(axis=1), minlength=len(centroids)
        )
        assignments = similarities[
            :, cluster_sizes >= min(MIN_CLUSTER_SIZE, cluster_sizes.max())
        ].argmax(axis=1)
        if cluster_sizes.max() < MIN_CLUSTER_SIZE:
            assignments[:] = 0
        cluster_sums = (
            np.eye(assignments.max() + 1, dtype=np.float32)[assignments].T @ points
        )
        norms = np.linalg.norm(cluster_sums, axis=1)
        centroids = cluster_sums / np.maximum(norms, 1e-6)[:, None]

    cluster_ids = np.unique(assignments)
    text_hashes = vectors["draw"].to_numpy()
    return pa.table(
        {
            "label": vectors["label"][: len(cluster_ids)],
            "centroid": list(centroids[cluster_ids]),
            "length": norms[cluster_ids].astype(float),
            "members": [
                text_hashes[assignments == cluster_id] for cluster_id in cluster_ids
            ],
        }
    )


def _kmeans_plus_plus_init(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Select initial centroids using k-means++."""
    rng, seed_indices = np.random.default_rng(0), [0]
    while len(seed_indices) < min(num_clusters, len(points)):
        distances = (
            np.maximum(
                1 - (points @ points[seed_indices].T).max(axis=1).astype(float), 1e-6
            )
            ** 2
        )
        seed_indices.append(rng.choice(len(points), p=distances / distances.sum()))
    return points[seed_indices]
