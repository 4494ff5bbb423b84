"""Tests for secret scanning. All passwords and keys in this file are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanloom.llm import queries
from spanloom.llm.guesses import PasswordStrengthEstimator, brute_force_bits
from spanloom.llm.secret_scan import SECRET_PATTERNS, find_secrets
from spanloom.llm.tasks import SLICE_BYTES
from tests.llm.texts import documents, sort_by_doc_id

GUESSER = PasswordStrengthEstimator()
HEX = "0123456789abcdef89abcdef"
AWS_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"


def find_pattern_spans(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(group), 0, "assign", m.end(2))
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("Summer2019", ["word", "date"]),
        ("24.12.1987", ["date"]),
        ("zxcvbnm,", ["walk"]),
        ("1qaz2wsx", ["walk", "walk"]),
        ("k7qk7qk7qk7q", ["repeat"]),
        ("Xm2pA", ["brute"]),
        ("monkeyXm2pAdfghj", ["word", "brute", "walk"]),
        ("", []),
    ],
)
def test_segments_passwords_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.cheapest(value)] == patterns


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["love", "1999", "asdf", "aa", "İ", "Q", "7", "!", "0102", "p4ss"]
        ),
        max_size=5,
    )
)
def test_segmentation_minimizes_entropy(parts):
    value = "".join(parts)
    matches = list(GUESSER.matches(value))

    @cache
    def enumerate_costs(start):
        if start == len(value):
            return {0.0}
        steps = [
            (start + 1, brute_force_bits(value[start])),
            *((m.end, m.bits) for m in matches if m.start == start),
        ]
        return {
            bits + suffix_bits
            for end, bits in steps
            for suffix_bits in enumerate_costs(end)
        }

    segments = GUESSER.cheapest(value)
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert GUESSER.bits(value) == pytest.approx(min(enumerate_costs(0)))


def test_estimator_supports_custom_wordlist():
    assert (
        PasswordStrengthEstimator(["Spanloom"]).bits("spanloom")
        < 5
        < GUESSER.bits("spanloom")
    )


def test_pattern_spans_use_code_point_offsets(spark):
    texts = [
        f'😀é TOKEN = "{HEX}" and {AWS_ACCESS_KEY_ID}, {AWS_ACCESS_KEY_ID[:-1]} {HEX[:-1]}',
        "token=abc token=token=abcdef apikey':  'abcdef paſſword=abcdefg toKen=abcdefg",
        "secret:\tabcdefgh" + "z" * 100_000 + f" {HEX}{HEX.upper()}",
    ]
    for text, row in zip(texts, sort_by_doc_id(find_secrets(documents(spark, texts)))):
        assert (
            [secret[:3] for secret in row.secrets if secret.kind in SECRET_PATTERNS]
            == find_pattern_spans(text)
            != []
        )


def test_detects_passwords_from_context_and_classifies_strength(spark):
    cases = {
        "db_pwd = 'correct horse'": [("weak", "correct horse")],
        "PASSWORD: Tr0ub&dor#zQ9!xW": [("strong", "Tr0ub&dor#zQ9!xW")],
        "see ftp://anna:Summer2019@example.org/x": [("weak", "Summer2019")],
        "Her password is qwerty12.": [("weak", "qwerty12")],
        "dump --password hunter2x9 shop": [("weak", "hunter2x9")],
        "<dbPassword>Summer2019</dbPassword>": [("weak", "Summer2019")],
        "Passwort: Hallo2019! CONTRASEÑA=amor1999": [
            ("weak", "Hallo2019!"),
            ("weak", "amor1999"),
        ],
        "mot de passe : `soleil 2019`": [("weak", "soleil 2019")],
        r"{\"password\": \"dragon#1\"}": [("weak", "dragon#1")],
        "pwd='Xk9(pq2Lm7zW4' pwd=[x9Lq2!mZr8#v": [
            ("strong", "Xk9(pq2Lm7zW4"),
            ("strong", "[x9Lq2!mZr8#v"),
        ],
        "The password is required. Pass the salt: quickly. Use the --password option.": [],
        "pwd='{{ vault.db }}' pwd='%(db_pwd)s' pwd=<insert yours> pwd=lookup(user, 1) pwd=${DB_PWD}&x=1": [],
        "pwd=xxxxxxxxxx pwd=${DB_PWD} pwd=<yours> pwd=getenv('X') pwd=******** pwd=abc": [],
    }
    for (text, expected), row in zip(
        cases.items(), sort_by_doc_id(find_secrets(documents(spark, cases)))
    ):
        assert [
            (s.kind, text[s.start : s.end])
            for s in row.secrets
            if s.kind not in SECRET_PATTERNS
        ] == expected


def test_masking_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [f"é😀 token={HEX}!x then {AWS_ACCESS_KEY_ID}.", HEX, "nothing here", None]
    masked_df = find_secrets(documents(spark, texts)).selectExpr(
        "doc_id", "coalesce(masked_text, text) AS text"
    )
    expected = ["é😀 token=[SECRET] then [SECRET].", "[SECRET]", "nothing here", None]
    assert [
        (row.text, row.secrets) for row in sort_by_doc_id(find_secrets(masked_df))
    ] == [(text, []) for text in expected]


def test_masks_many_secrets_and_long_secrets_across_slices(spark):
    texts = [
        "é" * SLICE_BYTES,
        f"key {AWS_ACCESS_KEY_ID}\n" * 50_000,
        "token=" + hashlib.shake_128().hexdigest(50_000),
    ]
    rows = sort_by_doc_id(find_secrets(documents(spark, texts).coalesce(1)))
    assert [row.masked_text for row in rows] == [
        None,
        "key [SECRET]\n" * 50_000,
        "token=[SECRET]",
    ]


def test_query_matches_reference_scan(spark, data_dir, corpus):
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(corpus) and any(row.n_assign for row in rows)
    for row in rows:
        spans = find_pattern_spans(corpus[row.doc_id]["text"], group=0)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_query_assignment_spans_start_at_key_name(spark, tmp_path):
    cases = {
        f'😀 Token = "{HEX}"': "assign:2:35,hex:11:35",
        f"{AWS_ACCESS_KEY_ID}SECRET:abcdef": "access:0:26,assign:20:33",
        f"{HEX}api_key={AWS_ACCESS_KEY_ID}": "hex:0:25,assign:24:52,access:32:52",
        "password=short": "",
        None: "",
    }
    documents(spark, cases).write.parquet(str(tmp_path / "documents.parquet"))
    for expected, row in zip(
        cases.values(),
        sort_by_doc_id(queries.secret_spans(spark, str(tmp_path))),
        strict=True,
    ):
        assert (
            ",".join(
                span
                for span in row.spans.split(",")
                if span.startswith(tuple(SECRET_PATTERNS))
            )
            == expected
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
