import textwrap

from molkin.llm.license_rules import RULES, SENTENCES
from molkin.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
)


def header(*names):
    """Format the sentences as a wrapped, numbered source comment with a placeholder copyright holder."""
    clauses = [
        (
            SENTENCES[name][0].replace("SOMEONE", "Example Labs")
            if name in SENTENCES
            else name
        )
        for name in names
    ]
    body = "\n\n".join(
        textwrap.fill(f"{number}. {clause}.", 50)
        for number, clause in enumerate(clauses)
    )
    return textwrap.indent(body, " * ", lambda line: True)


def test_detects_licenses_and_categories(spark):
    bsd = "bsd grant", "bsd source", "bsd binary"
    no_match = [], "none"
    cases = {
        **dict.fromkeys(EDGE_CASE_TEXTS, no_match),
        "no stop\nReleased under the MIT Licence\nmore words": (["MIT"], "permissive"),
        "Text. Licensed under the Apache License, Version 2.0. Text": (
            ["Apache-2.0"],
            "permissive",
        ),
        "This work is licensed under the GNU General\nPublic License, version 3.": (
            ["GPL-3.0"],
            "copyleft",
        ),
        "Licensed$$$ under%%% CC&&& BY-NC*** 4.0.### more": (
            ["CC-BY-NC-4.0"],
            "non-commercial",
        ),
        "code\n// SPDX-License-Identifier: GPL-2.0-only\ncode": (
            ["GPL-2.0"],
            "copyleft",
        ),
        "Copyright 2020 Example Labs, all rights reserved.": (
            ["All-Rights-Reserved"],
            "reserved",
        ),
        "Licensed under MPL 2.0. Licensed under MIT. Licensed under MPL-2.0.": (
            ["MPL-2.0", "MIT"],
            "weak copyleft",
        ),
        f"{LONG_TEXT}\nAll rights reserved.": (["All-Rights-Reserved"], "reserved"),
        "." * 50_000 + "\n-" * 50_000: no_match,
        header("rights reserved", *bsd, "bsd endorsement"): (
            ["All-Rights-Reserved", "BSD-3-Clause"],
            "permissive",
        ),
        header(*bsd): (["BSD-2-Clause"], "permissive"),
        header(*reversed(bsd)): no_match,
        header("mit grant", "Far", "Too far", "mit condition"): no_match,
        "This is not licensed under the MIT License. We discuss the Apache License. MIT.": no_match,
    }
    result_df = scan_licenses(make_documents_df(spark, list(cases)))
    assert collect_by_id(result_df, "licenses", "category") == dict(
        enumerate(cases.values())
    )


def test_detects_standard_gnu_headers(spark):
    gpl = (
        "This program is free software; you can redistribute it and/or modify\n"
        "it under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation; either version 2 of the License, or\n"
        "(at your option) any later version.\n"
    )
    lgpl = (
        "This library is free software; you can redistribute it and/or\n"
        "modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\n"
        "version 2.1 of the License, or (at your option) any later version.\n"
    )
    cases = {
        gpl: (["GPL-2.0"], "copyleft"),
        lgpl: (["LGPL-2.1"], "weak copyleft"),
        gpl.replace("version 2", "version 3"): (["GPL-3.0"], "copyleft"),
        gpl.replace("; you", ": you").replace(
            "; either version 2", ", either version 3"
        ): (["GPL-3.0"], "copyleft"),
        gpl.split("; ")[-1]: ([], "none"),
    }
    cases |= {
        textwrap.indent(text, " * "): expected for text, expected in cases.items()
    }
    result_df = scan_licenses(make_documents_df(spark, list(cases)))
    assert collect_by_id(result_df, "licenses", "category") == dict(
        enumerate(cases.values())
    )


def test_every_rule_matches_its_own_sentences(spark):
    bodies = (
        ". ".join(SENTENCES[name][-1] for name in rule.sentences) for rule in RULES
    )
    texts = [f"A title\n{textwrap.fill(body, 30)}" for body in bodies]
    expected = {
        doc_id: ([rule.license], len(rule.sentences))
        for doc_id, rule in enumerate(RULES)
    }
    assert (
        collect_by_id(
            scan_licenses(make_documents_df(spark, texts)),
            "licenses",
            "n_license_sentences",
        )
        == expected
    )


def test_plan_has_no_python_udfs_or_shuffles(spark):
    result_df = scan_licenses(spark.range(3).selectExpr("string(id) as text"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_handles_duplicate_rows_and_empty_input(spark):
    documents_df = make_documents_df(spark, ["Licensed under ISC"] * 3, [None, 1, 1])
    assert [
        (row.licenses, row["`c`"]) for row in scan_licenses(documents_df).collect()
    ] == [(["ISC"], "mine")] * 3
    assert scan_licenses(documents_df.limit(0)).collect() == []
