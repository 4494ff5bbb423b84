import random
import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanloom.llm import queries
from spanloom.llm.draws import sample_per_label
from spanloom.llm.language import fit_language_model, identify_languages
from spanloom.llm.ngrams import NgramHasher
from spanloom.llm.tables import read_corpus
from spanloom.llm.toxicity import fit_toxicity_model
from tests.llm.texts import documents, sort_by_doc_id, prose

# Made-up words used as placeholders for insults.
INSULTS = ("blorgface", "snargwit")


@pytest.fixture(scope="module")
def languages(spark):
    """A language identification model whose label "two" covers both German and Russian text."""
    labels = {"en": "one", "de": "two", "ru": "two"}
    rows = [
        (prose(seed, language=code), label)
        for seed in range(40)
        for code, label in labels.items()
    ]
    edge_cases = [(None, "one"), ("123", "digits"), (prose(1, language="fi"), None)]
    return fit_language_model(
        spark.createDataFrame(
            rows + edge_cases + rows[:1] * 60, "text string, lang string"
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def insults(spark):
    texts = [
        f"{prose(n, 30)} {INSULTS[n % 2] if n % 3 == 0 else ''} {prose(-n, 30)}"
        for n in range(150)
    ]
    docs = documents(spark, [*texts, None])
    return docs, docs.selectExpr(
        "doc_id", "nullif(CAST(doc_id % 3 = 0 AS int), doc_id - 1) AS toxic"
    )


def test_ngrams_do_not_cross_word_boundaries():
    hasher = NgramHasher(2, 4, bits=22)
    assert sorted(hasher.of("Ab,  c!")) == sorted([*hasher.of("ab"), *hasher.of("C")])
    assert len(set(hasher.of("ab"))) == len([" a", "ab", "b ", " ab", "ab ", " ab "])
    assert len(hasher.of("")) == len(hasher.of("1 ?")) == 0


def test_samples_are_bounded_distinct_and_deterministic(spark):
    df = spark.range(900).selectExpr(
        "least(id, 1) AS label", "IF(id % 3 = 0, 0, id) AS key"
    )
    sample = sorted(sample_per_label(df, "key", 20).collect())
    assert [row.label for row in sample] == [0] + [1] * 20 and len(set(sample)) == 21
    assert sorted(sample_per_label(df.repartition(5), "key", 20).collect()) == sample


def test_identifies_known_languages_and_rejects_unknown(spark, languages):
    known_texts = [
        prose(99, language="en"),
        prose(99, language="de"),
        prose(99, 9_000, "ru"),
        "the dog",
    ]
    unknown_texts = [prose(99, language="fi"), "日本語のテキスト", "12 !", None]
    rows = sort_by_doc_id(
        identify_languages(documents(spark, known_texts + unknown_texts), languages)
    )
    assert [row.lang_pred for row in rows[:4] + rows[-2:]] == [
        "one",
        "two",
        "two",
        "one",
        "und",
        "und",
    ]
    assert [row.rejected for row in rows] == [False] * 4 + [True] * 4
    assert all(row.score > 0.9 for row in rows[:3]) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert (
        set(languages.languages)
        == {"one", "two"}
        >= {row.lang_pred for row in rows[4:6]}
    )


def generate_varied_text(seed, num_words):
    """Generate text from a synthetic vocabulary large enough that short texts lie far from their centroid."""
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(500)]
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def test_near_duplicates_in_a_third_of_training_rows_do_not_cause_false_rejections(
    spark,
):
    base_words = generate_varied_text(-1_000, 200).split()
    near_duplicates = [
        " ".join([*base_words[:index], "changed", *base_words[index + 1 :]])
        for index in range(150)
    ]
    rows = [
        (text, "one")
        for text in [
            *near_duplicates,
            *(generate_varied_text(seed, 100) for seed in range(50)),
        ]
    ]
    rows += [(prose(seed, language="ru"), "two") for seed in range(250)]
    model = fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )
    unseen_texts = [
        generate_varied_text(seed, num_words)
        for seed in range(500, 520)
        for num_words in (10, 40, 200)
    ]
    assert {
        model.classify(text, 0.5)[::2] for text in unseen_texts + near_duplicates
    } == {("one", False)}
    assert model.classify(prose(99, 500, "fi"), 0.5)[2]


def test_scatter_includes_out_of_sample_texts(spark):
    docs = documents(
        spark,
        [generate_varied_text(seed, 100) for seed in range(20)]
        + [prose(n, 80, "ru") for n in range(200)],
    )
    # The Latin-script texts sort first by hash and fill the sample, but most texts are Cyrillic.
    docs = docs.filter("(doc_id < 20) = (xxhash64(text) < 0)")
    model = fit_language_model(
        docs,
        language=F.lit("one"),
        texts_per_language=docs.filter("doc_id < 20").count(),
    )
    assert min(model.scatter) > 100_000


def test_fits_with_one_example_per_language(spark):
    rows = [(prose(1, language=code), code) for code in ("en", "de")]
    examples = spark.createDataFrame(rows, "text string, lang string")
    assert fit_language_model(examples.coalesce(1)).classify(
        prose(2, language="de"), 0.5
    )[::2] == ("de", False)


def test_empty_training_set_predicts_undetermined_and_non_toxic(spark):
    empty_df = documents(spark, []).selectExpr("*", "'en' AS lang", "1 AS toxic")
    assert fit_language_model(empty_df).classify("some text", 0.5) == ("und", 0.0, True)
    assert fit_toxicity_model(empty_df, empty_df).score("some text") < 0.5


def test_language_accuracy_on_held_out_set(spark, data_dir, corpus):
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in corpus
    }
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.98
    )
    assert (
        np.mean([row.rejected for row in rows if corpus[row.doc_id].get("quality")])
        < 0.01
    )


def test_unseen_misspellings_of_an_insult_are_toxic(insults):
    model = fit_toxicity_model(*insults)
    for spelling in ("BLORGFACES", "blorgfaace", "snargwitt", "ssnargwit"):
        assert model.score(f"{prose(999, 40)} {spelling}") > 0.5
    assert (
        max(
            map(
                model.score,
                [prose(999), prose(999, 20_000), "", f"{prose(999, 40)} surface"],
            )
        )
        < 0.5
    )


def test_near_duplicates_of_a_toxic_text_do_not_make_its_benign_words_toxic(
    spark, insults
):
    docs, labels = insults
    base_text = " ".join(prose(seed, 8, "fi") for seed in range(12))
    near_duplicates = documents(
        spark, [f"{base_text} {INSULTS[0]} {index}" for index in range(200)]
    )
    near_duplicates = near_duplicates.withColumn("doc_id", F.col("doc_id") + 1_000)
    model = fit_toxicity_model(
        docs.union(near_duplicates),
        labels.union(near_duplicates.selectExpr("doc_id", "1")),
    )
    assert (
        model.score(prose(99, language="fi"))
        < 0.5
        < model.score(f"{prose(99)} {INSULTS[1]}")
    )


def test_learns_rare_insults_in_a_large_vocabulary(spark):
    # Random strings are placeholders for insults. The rare ones share no n-grams with the common ones.
    rng = random.Random(0)
    common = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(100)]
    rare = ["".join(rng.choices("αβγδεζηθικλμνξπρ", k=10)) for _ in range(5)]
    words = common * 30 + rare * 20
    docs = documents(
        spark,
        [
            f"{prose(n, 20)[:-1]} {word}"
            for n, word in enumerate(words + [""] * len(words))
        ],
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"CAST(doc_id < {len(words)} AS int) AS toxic")
    )
    assert (
        model.score(prose(-1, 20))
        < 0.5
        < min(model.score(f"{prose(-1, 20)} {word}") for word in common + rare)
    )


def test_training_is_independent_of_row_order_and_duplicates(insults):
    docs, labels = insults
    models = [
        fit_toxicity_model(df, labels, texts_per_label=30)
        for df in (docs, docs.union(docs).orderBy(F.rand(1)))
    ]
    assert len(models[0].embeddings) and np.array_equal(
        *(model.embeddings for model in models)
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.01", "sf0.1")
    rows = (
        queries.toxicity_scores(spark, larger_data_dir)
        .join(read_corpus(spark, larger_data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) > 0.9
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        < 0.01
    )
