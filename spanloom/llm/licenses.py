"""License detection by sentence matching, based on German, Manabe and Inoue, "A Sentence-Matching Method for
Automatic License Identification of Source Code Files".

Each sentence is normalized and mapped to the IDs of the license sentence patterns it matches. Ordered rules then map
sequences of IDs to licenses. Uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.llm.columns import text_or_empty, with_struct_fields

# Prefilter substrings: every match of ``SENTENCE_PATTERNS`` contains at least one. Both apply to normalized text.
LEGAL_STEMS = (
    "licen",
    " under ",
    "governed by",
    "subject to the terms",
    "reserv",
    "vorbehalten",
    "réserv",
    "permission",
    "redistribution",
    "endorse",
    "public domain",
    "as is",
    "gpl",
    "foundation",
    "either",
    " later",
    "cc by",
    "attribution",
    "commercial",
    "nc s",
    "nc n",
    " 3 0",
    " 4 0",
)

_NOT_NEGATED = r"(?<!\bnot )(?<!\bnever )(?<!n t )(?<!\bno longer )"
_UNDER = rf"\b{_NOT_NEGATED}(?:licen[sc]ed|released|distributed|available|published|provided|it) under "
_FAMILY = r"(?:(?:mit|isc|apache|bsd|general|mozilla|mpl|cc0?|creative)\b|[al]?gpl)"
_GRANT_PREFIX = rf"(?:{_UNDER}(?:the terms of )?(?:the |an? )?|governed by (?:the|an?) |licen[sc]e (?:identifier )?)"
# Spans from one license in a list to a later one. Stops at a new grant to avoid skipping that grant's first license.
_LIST_CONTINUATION = rf"\S*(?: (?!{_GRANT_PREFIX}(?:{_FAMILY}|gnu))\S+){{0,12}}? (?:or|and) (?:the |an? )?"
# Licenses listed before the target license, as in "the MIT and GPL licenses".
_PRECEDING_LICENSE = rf"(?:(?:{_FAMILY}|gnu){_LIST_CONTINUATION})??"
# A list can also continue from the end of the pattern's previous match, as in "GPL 2 or GPL 3".
_GRANT = rf"(?:{_GRANT_PREFIX}{_PRECEDING_LICENSE}|\G(?!^){_LIST_CONTINUATION})"
# The version and date that follow the license name at the start of a full license text.
_DATED = r"(?= version \d(?: \d+){0,2} (?:january|february|june|november) \d{4})"
_GPL = "general public licen[sc]e"
_CC = rf"{_GRANT}(?:cc by|creative commons attribution(?: licen[sc]e(?= cc by))?)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_VERSION = r"(?:public licen[sc]e|gpl|foundation|either) ?(?:version |v ?)?"

# Regexes for known license sentences, keyed by ID. They match lowercase, single-spaced words, so "2.0" is "2 0".
SENTENCE_PATTERNS: Mapping[str, str] = {
    "reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    "mit_name": rf"{_GRANT}mit\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_name": rf"{_GRANT}isc\b",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "apache_name": rf"{_GRANT}apache (?:software )?(?:licen[sc]e )?(?:version |v ?)?2\b",
    "apache_title": f"apache licen[sc]e{_DATED}",
    "apache_compliance": "you may not use this file except in compliance with the licen[sc]e",
    "bsd2_name": rf"{_GRANT}(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd3_name": rf"{_GRANT}(?:bsd 3 clause|3 clause bsd|new bsd)",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_endorse": "to endorse or promote products derived from this software",
    "gpl_name": rf"{_GRANT}(?:gnu )?(?:{_GPL}|gpl)|gnu {_GPL}{_DATED}",
    "lgpl_name": rf"{_GRANT}(?:gnu )?(?:(?:lesser|library) {_GPL}|lgpl)|gnu (?:lesser|library) {_GPL}{_DATED}",
    "agpl_name": rf"{_GRANT}(?:gnu )?(?:affero {_GPL}|agpl)|gnu affero {_GPL}{_DATED}",
    "v2": rf"{_VERSION}2\b(?! 1\b)",
    "v2_1": rf"{_VERSION}2 1\b",
    "v3": rf"{_VERSION}3\b",
    "or_later": r"any later version|\d or later",
    "mpl_name": rf"(?:{_GRANT}|subject to the terms of the )(?:mozilla public licen[sc]e|mpl) (?:version |v ?)?2\b",
    "cc_by": rf"{_CC}\b",
    "cc_nc": rf"(?:cc by|attribution) {_NC}\b",
    "cc_sa": rf"(?:cc by|attribution|\b{_NC}) {_SA}\b",
    "cc_nd": rf"(?:cc by|attribution|\b{_NC}) {_ND}\b",
    "cc_v3": rf"(?:cc by|attribution|\b{_NC}|\b{_SA}|\b{_ND}) 3 0\b",
    "cc_v4": rf"(?:cc by|attribution|\b{_NC}|\b{_SA}|\b{_ND}) 4 0\b",
    "cc_zero": rf"{_GRANT}(?:cc0|creative commons (?:zero|cc0))",
    "unlicense": rf"free and unencumbered software released into the public domain|{_GRANT}unlicense",
    "other_name": rf"{_UNDER}(?:the terms of )?+(?:the|an?) (?:(?!{_FAMILY}|licen|same |this )\S+ ){{1,5}}licen[sc]e\b",
    "bsd_unnumbered": rf"{_GRANT}bsd (?:style )?licen[sc]e",
    "as_is": "provided (?:by the copyright holders and contributors )?as is",
}

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "unknown",
    "copyleft",
    "restricted",
    "proprietary",
)
UNKNOWN = "NOASSERTION"


class LicenseRule(NamedTuple):
    """Maps the consecutive sentence IDs in ``sentences`` to a license. A trailing ``?`` makes an ID optional."""

    license: str
    terms: str
    sentences: str


def _gnu_rules(family: str, versions: Mapping[str, str]) -> list[LicenseRule]:
    name_id = f"{family.lower()}_name"
    versioned_rules = [
        LicenseRule(
            f"{family}-{version}-{suffix}",
            "copyleft",
            f"{name_id} {version_id} {or_later_id}",
        )
        for version_id, version in versions.items()
        for or_later_id, suffix in (("or_later", "or-later"), ("", "only"))
    ]
    return [*versioned_rules, LicenseRule(family, "copyleft", f"{name_id} or_later?")]


def _creative_commons_rules(category: str, *elements: str) -> list[LicenseRule]:
    name = "-".join(["CC", *elements])
    sentence_ids = " ".join(f"cc_{element.lower()}" for element in elements)
    versions = (("-4.0", "cc_v4"), ("-3.0", "cc_v3"), ("", ""))
    return [
        LicenseRule(name + suffix, category, f"{sentence_ids} {version_id}")
        for suffix, version_id in versions
    ]


# Each rule consumes the IDs it matches, so more specific rules must come first. License names follow SPDX.
RULES: Sequence[LicenseRule] = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "reserved? bsd_grant bsd_source bsd_binary bsd_endorse as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "reserved? bsd_grant bsd_source bsd_binary as_is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "reserved? bsd3_name"),
    LicenseRule("BSD-2-Clause", "permissive", "reserved? bsd2_name"),
    LicenseRule("MIT", "permissive", "reserved? mit_grant mit_notice as_is?"),
    LicenseRule("MIT", "permissive", "mit_name"),
    LicenseRule("ISC", "permissive", "isc_grant as_is?"),
    LicenseRule("ISC", "permissive", "isc_name"),
    LicenseRule("Apache-2.0", "permissive", "reserved apache_name apache_compliance"),
    LicenseRule("Apache-2.0", "permissive", "apache_name apache_compliance?"),
    LicenseRule("Apache-2.0", "permissive", "apache_title"),
    *_gnu_rules("AGPL", {"v3": "3.0"}),
    *_gnu_rules("LGPL", {"v2": "2.0", "v2_1": "2.1", "v3": "3.0"}),
    *_gnu_rules("GPL", {"v2": "2.0", "v3": "3.0"}),
    LicenseRule("MPL-2.0", "copyleft", "mpl_name v2?"),
    *_creative_commons_rules("restricted", "BY", "NC", "SA"),
    *_creative_commons_rules("restricted", "BY", "NC", "ND"),
    *_creative_commons_rules("restricted", "BY", "NC"),
    *_creative_commons_rules("restricted", "BY", "ND"),
    *_creative_commons_rules("copyleft", "BY", "SA"),
    *_creative_commons_rules("permissive", "BY"),
    LicenseRule("CC0-1.0", "public-domain", "cc_zero"),
    LicenseRule("Unlicense", "public-domain", "unlicense"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "reserved"),
    *(
        LicenseRule(UNKNOWN, "unknown", clause_id)
        for clause_id in ("mit_grant", "bsd_grant", "apache_compliance")
    ),
    *(
        LicenseRule(UNKNOWN, "unknown", name_id)
        for name_id in ("other_name", "bsd_unnumbered")
    ),
)

# Sentence boundary: a period that does not end an abbreviation, or a blank line.
_SENTENCE_END = r"\.(?<!\bv\.)(?<!\binc\.)\s|\n[ \t\r#*/]*\n"


def scan_licenses(
    documents: DataFrame,
    text: ColumnOrName = "text",
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] | None = None,
) -> DataFrame:
    """Detect licenses declared anywhere in each text and add the following columns:

    - ``license_sentences``: IDs of the matched sentence patterns, in order of appearance.
    - ``licenses``: distinct licenses in the same order, with ``NOASSERTION`` for an unrecognized grant.
    - ``license_terms``: the most restrictive of their ``LICENSE_CATEGORIES``, even if the text offers a choice.

    Null or empty text, or text with no license, yields two empty arrays and a null ``license_terms``.

    ``stems`` act as a prefilter, so every match of ``sentences`` must contain one. They default to ``LEGAL_STEMS``
    for the built-in patterns. Custom patterns are evaluated on every sentence by default.
    """
    if stems is None:
        stems = (
            LEGAL_STEMS
            if set(sentences.values()) <= set(SENTENCE_PATTERNS.values())
            else [""]
        )
    lower_text = F.lower(text_or_empty(text))
    sentence_ids = F.flatten(
        F.transform(
            _extract_legal_sentences(lower_text, stems),
            lambda s: _match_sentence_ids(s, sentences),
        )
    )
    annotated_df = with_struct_fields(
        documents, F.struct(sentence_ids.alias("license_sentences"))
    )
    classification = F.transform(
        F.array(_match_rules(F.col("license_sentences"), rules)),
        lambda indices: _classify_licenses(indices, rules),
    )
    return with_struct_fields(annotated_df, classification[0])


def _extract_legal_sentences(lower_text: Column, stems: Sequence[str]) -> Column:
    """Split text into normalized sentences and keep those containing any of ``stems``."""

    def contains_stem(text: Column) -> Column:
        return reduce(
            lambda acc, condition: acc | condition,
            (text.contains(stem) for stem in stems),
        )

    normalized = F.transform(
        F.split(lower_text, _SENTENCE_END),
        lambda s: F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "),
    )
    return F.filter(normalized, contains_stem)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the ID of every match, sorted by end offset because licenses in a list all match from the same grant."""

    def find_matches(sentence_id: str, pattern: str) -> Column:
        # Normalized sentences contain no newlines, so mark each match by replacing its last character with one.
        marked = F.regexp_replace(
            F.regexp_replace(sentence, pattern, "$0\n"), ".\n", "\n"
        )
        end_offsets = F.array_compact(
            F.transform(F.split(marked, ""), lambda char, i: F.when(char == "\n", i))
        )
        matches = F.transform(
            end_offsets,
            lambda end: F.struct(*alias_columns(place=end, name=F.lit(sentence_id))),
        )
        return F.when(sentence.rlike(pattern), matches).otherwise(F.array())

    return F.sort_array(
        F.concat(
            *(
                find_matches(sentence_id, pattern)
                for sentence_id, pattern in sentences.items()
            )
        )
    )["name"]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of matching rules. Each rule in turn rewrites its matches, e.g. ``<a><b>`` to ``#7``."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    # Collapse consecutive duplicate qualifiers, as in "version 2 (GPLv2) or later".
    leading_ids = {
        next((token for token in rule.sentences.split() if not token.endswith("?")), "")
        for rule in rules
    }
    qualifiers = "|".join(
        sorted(
            {token.rstrip("?") for rule in rules for token in rule.sentences.split()}
            - leading_ids
        )
    )
    sequence = F.regexp_replace(
        sequence, rf"((?:<(?:{qualifiers})>){{1,3}}?)\1++", "$1"
    )
    for index, rule in enumerate(rules):
        patterns = (
            f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
            for token in rule.sentences.split()
        )
        sequence = F.regexp_replace(sequence, "".join(patterns), f"#{index}")
    rule_indices = F.regexp_extract_all(sequence, F.lit(r"#(\d+)")).cast("array<int>")
    return F.when(F.size(sentence_ids) > 0, rule_indices).otherwise(F.array())


def _classify_licenses(rule_indices: Column, rules: Sequence[LicenseRule]) -> Column:
    names = F.lit([rule.license for rule in rules])
    category_ranks = F.lit([LICENSE_CATEGORIES.index(rule.terms) for rule in rules])
    max_rank = F.array_max(
        F.transform(rule_indices, lambda index: category_ranks[index])
    )
    licenses = F.array_distinct(F.transform(rule_indices, lambda index: names[index]))
    return F.struct(
        *alias_columns(
            licenses=licenses,
            license_terms=F.get(F.lit(list(LICENSE_CATEGORIES)), max_rank),
        )
    )
