"""Find and redact credentials using a single-pass automaton that combines all rules.

The pass records candidate match end positions. Small per-rule automata run only around those few positions,
scanning backward for the start of the match and forward for its end. No regex engine is run on the texts.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.automaton import SEPARATOR, compile_patterns
from molkin.llm.columns import Fields, apply_text_kernel, with_struct_fields
from molkin.llm.words import byte_mask, group_into_lists


class SecretRule(NamedTuple):
    """A rule for secrets that match ``pattern`` immediately after ``context`` and have at least ``min_length`` bytes.

    The reported span covers only the secret, or the whole match if ``spans_context`` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    context: str = ""
    spans_context: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Documented formats for tokens, keys, and credentials in URLs and headers.
FORMAT_RULES = (
    SecretRule("github_token", r"(gh[opsru]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("gitlab_token", r"glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+(\.[A-Za-z0-9_-]+)?", 30
    ),
    SecretRule(
        "authorization",
        r"[A-Za-z0-9+/_.=~-]+",
        16,
        r"(?i:authorization: *(bearer|basic) +)",
    ),
    SecretRule("url_login", r"[A-Za-z0-9_.%-]+:[^\s/@]+@", 6, r"://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----|(\s+[A-Za-z0-9+/=]{20,})*)",
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_SECRETS_SCHEMA = "secrets array<struct<kind string, start bigint, end bigint>>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` array of ``kind, start, end`` structs, sorted by start offset and then by rule order.

    Offsets are zero-based, end-exclusive and in code points. A span includes its context only if the rule sets
    ``spans_context``. Each rule selects its non-overlapping leftmost-longest matches, then drops those that are too
    short. Spans from different rules may overlap. Null or empty text yields an empty array. Each row is scanned
    independently and in full, without a shuffle, so duplicate rows get the same result and an empty input returns
    no rows. An existing ``secrets`` column is replaced.
    """
    scanner = _Scanner(rules)
    return with_struct_fields(
        documents,
        apply_text_kernel(
            lambda texts: {"secrets": scanner.scan(texts)}, _SECRETS_SCHEMA
        ),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Like `find_secrets`, but also replace each group of overlapping spans in ``text`` with a single ``mask``.

    Span offsets refer to the original text. Null texts and texts without secrets are left unchanged.
    """
    scanner = _Scanner(rules)

    def redact(texts: pa.Array) -> Fields:
        secrets = scanner.scan(texts)
        spans_by_row = enumerate(secrets.to_pylist())
        masked = [
            _mask_secrets(texts[row].as_py(), spans, mask) if spans else None
            for row, spans in spans_by_row
        ]
        return {"text": masked, "secrets": secrets}

    def fall_back_to_original(result: Column) -> Column:
        return result.withField("text", F.coalesce(result["text"], "text"))

    return with_struct_fields(
        documents,
        fall_back_to_original(
            apply_text_kernel(redact, f"text string, {_SECRETS_SCHEMA}")
        ),
    )


def _mask_secrets(text: str, secrets: list[dict], mask: str) -> str:
    segments, last_end = [], 0
    for secret in secrets:
        if not segments or secret["start"] > last_end:
            segments.append(text[last_end : secret["start"]])
        last_end = max(last_end, secret["end"])
    return mask.join([*segments, text[last_end:]])


class _SpanExtractor:
    """Resolves one rule's candidate match end positions into spans."""

    def __init__(self, rule: SecretRule):
        self.min_length = rule.min_length
        self.spans_context = rule.spans_context
        self.context = compile_patterns([rule.context])
        self.secret = compile_patterns([rule.pattern])
        self.pattern = f"({rule.context})({rule.pattern})"
        self.backwards = compile_patterns([self.pattern], backwards=True)
        if self.secret.accepts[0]:
            raise ValueError(
                f"The pattern of the rule {rule.kind} matches the empty text."
            )

    def spans(
        self, data: bytes, candidate_ends: list[int]
    ) -> Iterator[tuple[int, int]]:
        last_end = 0
        for match_start in self._beginnings(data, candidate_ends):
            if match_start < last_end:
                continue
            for secret_start in reversed(self.context.match_ends(data, match_start)):
                if ends := self.secret.match_ends(data, secret_start):
                    last_end = ends[-1]
                    if last_end - secret_start >= self.min_length:
                        yield (
                            match_start if self.spans_context else secret_start
                        ), last_end
                    break

    def _beginnings(self, data: bytes, candidate_ends: list[int]) -> list[int]:
        """Return all match start offsets, ascending. Overlapping backward scans merge, so no byte is read twice."""
        match_starts, states, position = [], set(), 0
        while candidate_ends or (states and position >= 0):
            if not states or (candidate_ends and candidate_ends[-1] == position):
                position = candidate_ends.pop()
                states.add(0)
            states = {
                self.backwards.step(state, data[position]) for state in states
            } - {self.backwards.dead_state}
            if any(self.backwards.accepts[state] for state in states):
                match_starts.append(position)
            position -= 1
        return match_starts[::-1]


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]):
        self.kinds = pa.array([rule.kind for rule in rules], pa.string())
        self.delimiters = [_SpanExtractor(rule) for rule in rules]
        self.combined = compile_patterns(
            [extractor.pattern for extractor in self.delimiters], searching=True
        )

    def scan(self, texts: pa.Array) -> pa.ListArray:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = SEPARATOR.join(encoded)
        rule_masks = self.combined.accepts[self.combined.states_after(data)]
        match_ends = np.flatnonzero(rule_masks)
        spans = sorted(
            (start, rule_id, end)
            for rule_id, extractor in enumerate(self.delimiters)
            for start, end in extractor.spans(
                data, match_ends[rule_masks[match_ends] >> rule_id & 1 == 1].tolist()
            )
        )
        start, rule_id, end = np.array(spans, np.int64).reshape(-1, 3).T

        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        row_ids = np.searchsorted(text_starts, start, "right") - 1
        continuations = np.flatnonzero(byte_mask(data, _CONTINUATION_BYTES))
        row_start, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (text_starts[row_ids], start, end)
        )
        fields = [self.kinds.take(rule_id), start - row_start, end - row_start]
        return group_into_lists(
            row_ids,
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]),
            len(texts),
        )
