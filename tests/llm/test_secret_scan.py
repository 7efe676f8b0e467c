"""Test secret detection and redaction. All credentials in this file are fake."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from molkin.llm.automaton import compile_patterns
from molkin.llm.secret_scan import DEFAULT_RULES, find_secrets, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
)

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:A)", ""]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,3}", "{2,}"])
    ),
    max_leaves=5,
)

FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "passwd",
        "secret",
        "api_key",
        "APIKEY",
        "AKIA",
        "ghp_",
        "xoxb-",
        "eyJ",
        "://",
        "AIza",
    ),
    *(
        "Authorization: Bearer ",
        "-----BEGIN RSA PRIVATE KEY-----",
        "-----END RSA PRIVATE KEY-----",
    ),
    *("glpat-", "sk_live_", "Q7Q7Q7", "0a1b2c3d4e5f0a1b", "zzzzzzzzzz"),
    *"==:  \"'.@\né😀ſx",
]


def found_by_regular_expressions(text):
    spans = [
        (match.start("secret"), rule_index, match.end("secret"))
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(
            f"{rule.context}(?P<secret>{rule.pattern})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return [
        (DEFAULT_RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(spans)
    ]


@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc", max_size=7))
def test_combined_automaton_agrees_with_regex_fullmatch(patterns, text):
    automaton, state = compile_patterns(patterns), 0
    for byte in text.encode():
        state = automaton.step(state, byte)
    assert automaton.accepts[state] == sum(
        1 << n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text)
    )


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["(a*b*)*|a|bb"]).transitions) == 2


def test_vectorized_states_match_sequential_scan():
    automaton = compile_patterns(["a[bc]*d", "c{5}"], searching=True)
    state = 0
    states = []
    data = bytes(random.Random(0).choices(b"abcd", [1, 900, 900, 1], k=20_001))
    for byte in data:
        states.append(state := automaton.step(state, byte))
    assert automaton.states_after(data).tolist() == states


@pytest.mark.parametrize(
    "pattern", ["^a", r"(a)\1", "(?=a)", "a+?", "(a", "a)", r"\bx", "é"]
)
def test_rejects_unsupported_syntax(pattern):
    with pytest.raises(ValueError, match="does not support"):
        compile_patterns([pattern])


def test_spans_match_regex_reference(spark):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + " token=" + "a" * 3_000,
        "token:token:abcdefghi",
        "token=",
        "abcdefghi",
    ]
    texts += ["eyJzzzzzzzzzz.eyJzzzzzzzzzz.zzzzzzzzzz", "db://name:made-up@example.com"]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))) for _ in range(4_000)
    ]
    expected = dict(enumerate(map(found_by_regular_expressions, texts)))
    assert {kind for spans in expected.values() for kind, _, _ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert (
        collect_by_id(find_secrets(make_documents_df(spark, texts)), "secrets")
        == expected
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f'é token = "{"0a" * 20}" and AKIA{"Q" * 16}.': 'é token = "[REDACTED]" and [REDACTED].'
    }
    cases |= {
        "0a" * 16: "[REDACTED]",
        "token = short": "token = short",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(make_documents_df(spark, list(cases)))
    assert collect_by_id(redacted_df, "text") == dict(enumerate(cases.values()))
    assert not any(collect_by_id(find_secrets(redacted_df), "secrets").values())


def test_handles_duplicate_rows_and_empty_input(spark):
    documents_df = make_documents_df(spark, ["0a" * 16] * 3, [None, 1, 1])
    assert [row.secrets for row in find_secrets(documents_df).collect()] == [
        [("hex", 0, 32)]
    ] * 3
    assert find_secrets(documents_df.limit(0)).collect() == []
