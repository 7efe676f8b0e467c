"""Render conversations as training texts with a loss mask, in a format that round-trips losslessly."""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin.llm.columns import text_or_empty
from molkin.llm.templates import RenderedText, compile_template
from molkin.operators.ranking import rank_large_groups
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage_measured

TURNS_PER_PART = 1_024

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RENDERED_TYPE = pa.struct(
    [("text", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
)


class ChatFormat:
    """A compiled chat template, the control strings that delimit its turns, and a regex to parse them.

    The template receives ``messages``, each with ``role`` and ``content``, the flags ``first_part`` and
    ``add_generation_prompt``, and the ``controls`` by name. ``turn_pattern`` matches one rendered turn. It
    has the named groups ``content`` and ``role``, plus one for each role that has a dedicated marker.

    Control strings in roles and contents are escaped by inserting a backslash after their first character,
    in addition to any backslashes already there. No control string is left unescaped, and no other text changes.
    """

    def __init__(self, template: str, controls: Mapping[str, str], turn_pattern: str):
        heads = [text[:1] for text in controls.values()]
        tails = [text[1:] for text in controls.values()]
        if not all(tails) or "\\" in heads or {"\\", *heads} & set("".join(tails)):
            raise ValueError(
                "Control strings must go on after their first character, with no backslash or opener."
            )
        self._render = compile_template(template, controls)
        self._turn = re.compile(turn_pattern, re.DOTALL)
        lookarounds = "|".join(
            rf"(?<={re.escape(head)})(?=\\*{re.escape(tail)})"
            for head, tail in zip(heads, tails)
        )
        head_pattern = (
            f"([{re.escape(''.join(heads))}])(?:{lookarounds})"
            if controls
            else "((?!))"
        )
        self._bare = re.compile(head_pattern)
        self._escaped = re.compile(head_pattern + r"\\")

    def escape(self, text: str) -> str:
        return self._bare.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        first_part: bool = True,
        prompt: bool = False,
    ) -> RenderedText:
        messages = [
            {"role": self.escape(role), "content": self.escape(text)}
            for role, text in turns
        ]
        return self._render(
            messages=messages, first_part=first_part, add_generation_prompt=prompt
        )

    def read_turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse ``formatted`` back into its original ``(role, text)`` pairs."""
        turns = []
        for match in self._turn.finditer(formatted):
            groups = {
                name: text
                for name, text in match.groupdict().items()
                if text is not None
            }
            content = groups.pop("content")
            turns.append(
                (self.unescape(groups.get("role", min(groups))), self.unescape(content))
            )
        return turns


INSTRUCTION_FORMAT = ChatFormat(
    """
    {{- begin if first_part -}}
    {%- for message in messages -%}
        {%- if message.role == 'user' -%}
            {{ ask }}{{ message.content }}{{ end_ask }}
        {%- elif message.role == 'assistant' -%}
            {{ answer }}{% generation %}{{ message.content }}{% endgeneration %}{{ end }}
        {%- else -%}
            {{ speaker }}{{ message.role }}{{ says }}{{ message.content }}{{ end }}
        {%- endif -%}
    {%- endfor -%}
    {{- answer if add_generation_prompt -}}
    """,
    {
        "begin": "<s>",
        "end": "</s>",
        "ask": "[INST]",
        "end_ask": "[/INST]",
        "answer": "[ANSWER]",
        "speaker": "[ROLE]",
        "says": "[TEXT]",
    },
    r"(?:(?P<user>\[INST])|(?P<assistant>\[ANSWER])|\[ROLE](?P<role>.*?)\[TEXT])(?P<content>.*?)(?:\[/INST]|</s>)",
)


def format_conversations(
    conversations: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    add_generation_prompt: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, part, n_parts, text, loss_spans``.

    ``loss_spans`` are the code point ranges, end exclusive, inside the template's ``generation`` tags.
    Each conversation produces one row with part 0, unless it has more than ``turns_per_part`` turns. Longer ones
    use a distributed sort and are rendered in consecutive parts of that size, so no task holds a whole one.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("text string, loss_spans array<struct<start bigint, end bigint>>")
    def render_parts(
        parts: pa.Array, first_part_flags: pa.Array, prompt_flags: pa.Array
    ) -> pa.Array:
        rendered = (
            chat_format.render(
                [(turn["role"], turn["text"]) for turn in part.as_py()],
                is_first,
                add_prompt,
            )
            for part, is_first, add_prompt in zip(
                parts, first_part_flags.to_pylist(), prompt_flags.to_pylist()
            )
        )
        return pa.array(map(tuple, rendered), _RENDERED_TYPE, size=len(parts))

    turn = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    parts = _assign_parts(turns, turns_per_part).groupBy(
        "conversation", "part", "n_parts"
    )
    parts = parts.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rendered = render_parts(
        "turns",
        F.col("part") == 0,
        F.expr("part = n_parts - 1") & F.lit(add_generation_prompt),
    )
    return parts.select(
        "conversation.conv_id", "part", "n_parts", F.inline(F.array(rendered))
    )


def _assign_parts(turns: DataFrame, size: int) -> DataFrame:
    """Add each turn's ``part`` and its conversation's ``n_parts``."""
    single_part_cols = {
        "part": F.lit(0).cast("bigint"),
        "n_parts": F.lit(1).cast("bigint"),
    }
    oversized = stage_measured(
        turns.groupBy("conversation").count().filter(F.col("count") > size)
    )
    if not oversized.n_rows:
        return turns.withColumns(single_part_cols)
    ranked = rank_large_groups(
        broadcast_or_salted_join(turns, oversized, "conversation"),
        ["conversation"],
        [F.asc("turn")],
    )
    multipart_turns = ranked.selectExpr(
        "conversation",
        "turn",
        f"(rank - 1) div {size} as part",
        f"ceil(count / {size})",
    )
    return (
        broadcast_or_salted_join(turns, oversized, "conversation", "left_anti")
        .withColumns(single_part_cols)
        .union(multipart_turns)
    )
