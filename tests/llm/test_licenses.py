from spanloom.llm import queries
from spanloom.llm.licenses import RULES, SENTENCE_PATTERNS, LicenseRule, scan_licenses
from tests.llm.texts import documents, sort_by_doc_id, prose

BSD = """# Copyright (c) Example, Inc. All rights reserved.
# Redistribution and use in source and binary
# forms are permitted provided that these conditions are met:
# 1. Redistributions of source code must retain the above copyright notice.
# 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = "# 3. No name may be used to endorse or promote products\n# derived from this software."
GPL = """ * You can redistribute it and/or modify it under the terms of the GNU {}General Public
 * License as published by the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software to use it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + NON_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    GPL.format("", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GPL.format("Lesser ", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: (["NOASSERTION"], "unknown"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0-only"], "copyleft"),
    "Released under GPLv3 or later": (["GPL-3.0-or-later"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0. More.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "Available under CC BY 3.0. Data released under CC0.": (
        ["CC-BY-3.0", "CC0-1.0"],
        "permissive",
    ),
    prose(1, 50_000)
    + "\nRELEASED!! UNDER!! THE!! MIT!! LICENSE." * 2: (["MIT"], "permissive"),
    "Released under the MIT License. All rights reserved.": (
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "Dual licensed under the MIT and GPL licenses.": (["MIT", "GPL"], "copyleft"),
    "SPDX-License-Identifier: GPL-2.0-only OR MIT OR Apache-2.0": (
        ["GPL-2.0-only", "MIT", "Apache-2.0"],
        "copyleft",
    ),
    "Apache License\n  Version 2.0, January 2004": (["Apache-2.0"], "permissive"),
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "Made available under the terms of the Eclipse Public License 2.0.": (
        ["NOASSERTION"],
        "unknown",
    ),
    "Use of this code is governed by a BSD-style license.": (
        ["NOASSERTION"],
        "unknown",
    ),
    "© Beispiel. Alle Rechte vorbehalten.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "TOUS DROITS RÉSERVÉS": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "Todos los derechos reservados.": (
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    "Software distributed under the License is provided under the terms of the License.": (
        [],
        None,
    ),
    "It isn't released under the MIT License. It is no longer available under CC0.": (
        [],
        None,
    ),
    "This is not licensed under the MIT License.": ([], None),
    "She studied at MIT, saw an Apache 2 times and has a driving license.": ([], None),
}


def test_detects_licenses_from_ordered_sentence_matches(spark):
    rows = sort_by_doc_id(scan_licenses(documents(spark, CASES)))
    assert [(row.licenses, row.license_terms) for row in rows] == list(CASES.values())
    assert rows[0].license_sentences == [
        "reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]


def test_detects_multiple_licenses_of_same_family_in_one_sentence(spark):
    both_cc = ["CC-BY-4.0", "CC-BY-NC-4.0"]
    both_gpl = ["GPL-2.0-only", "GPL-3.0-only"]
    cases = {
        "Text licensed under CC BY 4.0\n" * 2_000
        + "Photos licensed under CC BY-NC 4.0": (both_cc, "restricted"),
        "𠀀𠀀 licensed under CC BY 4.0 and CC BY-NC 4.0": (both_cc, "restricted"),
        "Text licensed under CC BY\nPhotos licensed under CC BY-NC": (
            ["CC-BY", "CC-BY-NC"],
            "restricted",
        ),
        "SPDX-License-Identifier: GPL-2.0\nSPDX-License-Identifier: GPL-3.0": (
            both_gpl,
            "copyleft",
        ),
        "SPDX-License-Identifier: GPL-2.0-only OR GPL-3.0-only": (both_gpl, "copyleft"),
        "Code released under MIT\nFonts released under GPLv2 or GPLv3": (
            ["MIT", *both_gpl],
            "copyleft",
        ),
    }
    rows = sort_by_doc_id(scan_licenses(documents(spark, cases)))
    assert [(row.licenses, row.license_terms) for row in rows] == list(cases.values())
    assert rows[0].license_sentences == ["cc_by", "cc_v4"] * 2_000 + [
        "cc_by",
        "cc_nc",
        "cc_v4",
    ]


def test_name_followed_by_abbreviation_counts_as_one_license(spark):
    cases = {
        "Licensed under the GNU General Public License version 2 (GPLv2) or later": [
            "GPL-2.0-or-later"
        ],
        "Licensed under the GNU General Public License (GPL) version 3": [
            "GPL-3.0-only"
        ],
        "Licensed under a Creative Commons Attribution License (CC BY 4.0)": [
            "CC-BY-4.0"
        ],
        "Licensed under Creative Commons Attribution-NonCommercial-ShareAlike (CC BY-NC-SA 4.0)": [
            "CC-BY-NC-SA-4.0"
        ],
    }
    assert [
        row.licenses for row in sort_by_doc_id(scan_licenses(documents(spark, cases)))
    ] == list(cases.values())


def test_detects_grants_without_license_keyword(spark):
    cases = {
        "Released under MIT.": ["MIT"],
        "Available under Apache 2.0.": ["Apache-2.0"],
        "Copyright Example. Released\nunder BSD 3-Clause.": ["BSD-3-Clause"],
        "Published under MPL 2.0.": ["MPL-2.0"],
        "Subject to the terms of the MPL 2.0.": ["MPL-2.0"],
        "Governed by the ISC terms.": ["ISC"],
        "Provided under CC_BY_NC 4.0.": ["CC-BY-NC-4.0"],
    }
    assert [
        row.licenses for row in sort_by_doc_id(scan_licenses(documents(spark, cases)))
    ] == list(cases.values())


def test_stem_prefilter_does_not_change_results(spark):
    grants = [
        "Released under",
        "Use it under the",
        "Governed by a",
        "Licence:",
        "Subject to the terms of the",
        "",
    ]
    names = [
        "MIT",
        "ISC",
        "Apache 2",
        "simplified BSD",
        "new BSD",
        "GPL2",
        "LGPL",
        "AGPL",
        "MPL 2",
        "CC0",
        "Unlicense",
    ]
    names += [
        "CC/BY",
        "CC/BY/ND",
        "Attribution NC",
        "NC-SA",
        "NC-ND",
        "NonCommercial ShareAlike",
        "SA 3.0",
        "ND 4.0",
    ]
    names += [
        "Foundation v2",
        "either 2.1",
        "either version 3",
        "2 or later",
        'provided "AS\nIS"',
    ]
    names += [
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"
    ]
    names += ["You may not use this file except in compliance with the License"]
    df = documents(
        spark, [*CASES, *(f"{grant} {name}" for grant in grants for name in names)]
    )
    unfiltered = sort_by_doc_id(scan_licenses(df, stems=[""]))
    assert {name for row in unfiltered for name in row.license_sentences} == set(
        SENTENCE_PATTERNS
    )
    assert sort_by_doc_id(scan_licenses(df)) == unfiltered


def test_custom_patterns_do_not_require_stems(spark):
    patterns = {"beer": "buy me a beer"}
    rules = [LicenseRule("Beerware", "permissive", "beer")]
    assert scan_licenses(
        documents(spark, ["Buy me a beer."]), "text", patterns, rules
    ).first().licenses == ["Beerware"]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        step.rstrip("?") for rule in RULES for step in rule.sentences.split()
    } == set(SENTENCE_PATTERNS)


def test_detects_all_license_lines_in_corpus(spark, data_dir, corpus):
    license_by_line = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        doc_id: {name for line, name in license_by_line.items() if line in row["text"]}
        for doc_id, row in corpus.items()
    }
    rows = queries.document_licenses(spark, data_dir).collect()
    assert {
        row.doc_id: set(filter(None, row.licenses.split(","))) for row in rows
    } == expected
