"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from molkin.frames import create_local_df
from molkin.llm.chat_format import INSTRUCTION_FORMAT, ChatFormat, format_conversations
from molkin.llm.queries import conversation_digests
from molkin.llm.templates import (
    Node,
    TemplateError,
    compile_template,
    fold_constants,
    parse,
)
from tests.llm.corpus import LONG_TEXT, with_clashing_columns

CONTROL_TOKENS = ["<s>", "</s>", "[INST]", "[/INST]", "[ANSWER]", "[ROLE]", "[TEXT]"]
FRAGMENTS = [
    *CONTROL_TOKENS,
    "<",
    "[",
    "\\",
    "/s>",
    "INST]",
    "s>",
    " ",
    "\n",
    "é😀",
    "{{ end }}",
    "user",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_conversations_df(spark, rows):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@pytest.mark.parametrize(
    "template, expected",
    [
        ("a {{- 1 + 2 -}} b{# gone #}", "a3b"),
        ("{{ '<' + word | trim | upper + '}}' }}{{ missing }}{{ items[9] }}", "<HI}}"),
        (
            "{% for x in items %}{{ loop.index ~ x }}{{ ',' if not loop.last else '.' }}{% endfor %}",
            "1p,2q.",
        ),
        (
            "{% if items | length > 2 %}a{% elif 'q' in items and items[-1] == 'q' %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set n = 7 % 4 %}{% for x in items %}{% set n = 0 %}{% endfor %}{{ none or n }}",
            "3",
        ),
        ("{{ word.__class__ }}{{ items.append }}{{ word['upper'] }}", ""),
    ],
)
def test_renders_supported_template_syntax(template, expected):
    assert compile_template(template)(word=" hi ", items=["p", "q"]).text == expected


@pytest.mark.parametrize(
    "template",
    [
        "{{ open('f') }}",
        "{{ a | eval }}",
        "{% import os %}",
        "{% if a %}",
        "{% endfor %}",
        "{{ a",
        "{% set end = 1 %}",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(TemplateError):
        compile_template(template, {"end": "</s>"})


def test_constants_are_folded_and_dead_branches_dropped():
    tree = parse(
        "a{{ end | upper }}{% if loud and x %}!{% else %}{{ 1 + 1 }}{% endif %}"
    )
    assert fold_constants(tree, {"end": "z", "loud": 0}) == Node(
        "block", children=(Node("text", "aZ2"),)
    )


def test_generation_spans_use_code_point_offsets_and_merge_when_nested():
    render = compile_template(
        "😀{% generation %}a{% generation %}{{ x }}{% endgeneration %}{% endgeneration %}b"
    )
    assert render(x="éé") == ("😀aééb", [(1, 4)])


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        ),
        max_size=4,
    )
)
def test_turns_round_trip_without_control_token_injection(turns):
    text, spans = INSTRUCTION_FORMAT.render(turns)
    assert INSTRUCTION_FORMAT.read_turns(text) == turns
    span_texts = [INSTRUCTION_FORMAT.unescape(text[start:end]) for start, end in spans]
    assert span_texts == [content for role, content in turns if role == "assistant"]
    assert not any(
        token in INSTRUCTION_FORMAT.escape(content)
        for token in CONTROL_TOKENS
        for _, content in turns
    )


def test_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError, match="Control strings"):
        ChatFormat("", {"mark": "###"}, "")


def test_splits_long_conversations_into_ordered_parts(spark):
    turns = [("assistant" if turn % 2 else "user", f"t{turn}") for turn in range(25)]
    rows = [(None, turn, *message) for turn, message in enumerate(turns)][::-1] + [
        (1, 0, "user", "hi")
    ]
    formatted = format_conversations(
        make_conversations_df(spark, rows),
        add_generation_prompt=True,
        turns_per_part=10,
    ).collect()
    parts = sorted((row.part, row.text) for row in formatted if row.conv_id is None)
    assert [part for part, _ in parts] == [0, 1, 2]
    assert (
        "".join(text for _, text in parts)
        == INSTRUCTION_FORMAT.render(turns, prompt=True).text
    )
    assert [row.text for row in formatted if row.conv_id] == [
        "<s>[INST]hi[/INST][ANSWER]"
    ]


def test_round_trip_digests_match_input(spark):
    rng = random.Random(10)
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=5)) for _ in range(30))]
    choices = (
        [None, *range(40), *[7] * 100],
        [None, *range(9)],
        ["user", "assistant", "tool", None],
        texts,
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(3_000)]
    rows.append((99, 0, "assistant", LONG_TEXT))

    def compute_expected_row(conv_id):
        conv_rows = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in rows
            if key == conv_id
        ]
        turns = [(role, text) for *_, role, text in sorted(conv_rows)]
        answers = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        formatted = INSTRUCTION_FORMAT.render(turns).text
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(answers),
            sha256(answers),
            len(formatted),
        )

    actual = conversation_digests(make_conversations_df(spark, rows)).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        map(compute_expected_row, {row[0] for row in rows}), key=str
    )
    assert conversation_digests(make_conversations_df(spark, [])).collect() == []
