import re
from collections import Counter

from spanloom.llm import queries
from spanloom.llm.quality import clean_lines
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_by_doc_id, prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def test_metrics_match_reference_for_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n \n \nx\nx\r\nx",
        "<#> 5%",
    ]
    texts += [prose(1, 49), prose(1, 50), prose(1, 100_000)]
    rows = sort_by_doc_id(clean_lines(documents(spark, texts)))
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        compute_reference_metrics(text or "") for text in texts
    ]


def test_removes_bad_lines_and_rejects_documents_over_loss_threshold(spark):
    bad_line_by_rule = {
        "navigation": "Home | News | Sport | Weather.",
        "boilerplate": "This site uses cookies.",
        "noise": "WIN!!! $$$ NOW!!!",
        "punctuation": "posted in general",
    }
    valid_lines = [
        prose(1, 100),
        "Short. But a sentence",
        prose(2, 100) + " Read the privacy policy.",
    ]
    texts = [
        "\n".join([valid_lines[0], line, " ", *valid_lines[1:]])
        for line in [*bad_line_by_rule.values(), "Read more..."]
    ]
    menu = " | ".join(f"Page{number}" for number in range(40))
    *cleaned_rows, rejected_row = sort_by_doc_id(
        clean_lines(documents(spark, [*texts, f"{prose(3)}\n{menu}"]))
    )
    assert [row.broken_rules for row in cleaned_rows] == [
        [rule] for rule in [*bad_line_by_rule, "navigation"]
    ]
    assert all(
        row.kept
        and row.clean_text == "\n".join(valid_lines)
        and 0 < row.lost_share < 0.1
        for row in cleaned_rows
    )
    assert (rejected_row.kept, rejected_row.base_failed, rejected_row.clean_text) == (
        False,
        False,
        prose(3),
    )


def test_supports_custom_rules(spark):
    cleaned_df = clean_lines(
        documents(spark, ["keep\ndrop"]), rules={"mine": lambda line: line == "drop"}
    )
    assert cleaned_df.select("clean_text", "broken_rules", "lost_share").first() == (
        "keep",
        ["mine"],
        0.5,
    )


def test_corpus_metrics_match_reference_and_verdicts_match_labels(
    spark, data_dir, corpus
):
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search(
        "Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows = verdicts_df.collect()
    assert len(rows) == len(corpus)
    for row in rows:
        document = corpus[row.doc_id]
        assert [row[name] for name in METRIC_COLUMNS] == compute_reference_metrics(
            document["text"]
        )
        assert row.kept == (
            not row.base_failed and bool(document.get("quality", row.kept))
        )
