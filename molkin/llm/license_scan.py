"""Detect licences by sentence matching, using only built-in Spark functions and no shuffle.

Each sentence of a text is normalised and looked up among the known licence sentences. This encodes the
text as a short string such as ``;;<3>;<4>;``, with a semicolon per sentence and an ID token for each
known one. The rules are then matched against that string in order.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.functions.evaluation import let
from molkin.llm.columns import text_or_empty, with_struct_fields
from molkin.llm.license_rules import CATEGORIES, RESERVED, RULES, SENTENCES, LicenseRule

# Sentence boundary: punctuation followed by whitespace (except "v." for "version"), or a line with no letters or digits.
_SENTENCE_END = r"[.!?:;](?<!\bv\.)[^\p{L}\p{N}\s.!?:;]*+\s|\n[^\p{L}\p{N}\n]*+\n"

# Parts that differ between variants of a sentence: subject and verb, filler words, the copyright holder, and ".0".
_VARIABLE_PARTS = (
    r"^ (?:(?:this|the) (?:work|file|code|software|program|project|library|content|document|text|article) is)(?= )",
    r"^ copyright .*(?= all rights reserved $)",
    r" (?:(?:licensed|released|distributed|published|available)(?= under )|(?<= under )(?:the terms of the|the|a)(?= )"
    r"|(?:license|version|international|v|(?<=\d )0)(?= )|(?<= name of )(?:\S+ ){0,15}?\S+(?= nor the names ))",
)
_MAX_NAME_WORDS = 16


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentences: Mapping[str, Sequence[str]] = SENTENCES,
) -> DataFrame:
    """Add the columns ``licenses`` (distinct, in order of appearance), ``category`` and ``n_license_sentences``.

    The category is that of the most restrictive licence granted. It is "reserved" if the text only reserves
    rights, and "none" if no rule matches, including for null or empty text. Matching ignores case, punctuation,
    comment markers and line wrapping, and a notice on its own line does not need a full stop.
    Sentences that only mention a licence do not match. Each row is scanned independently and in full, so duplicate
    rows get the same result and empty input gives empty output. Existing columns with these names are overwritten.
    """
    sentence_ids = {name: sentence_id for sentence_id, name in enumerate(sentences)}
    sequence = _encode_sentence_sequence(*_build_sentence_lookup(documents, sentences))

    def apply_rules(encoded: Column) -> Column:
        tagged = encoded
        for rule_id, rule in enumerate(rules):
            pattern = f";{{0,{rule.max_gap + 1}}}".join(
                f"<{sentence_ids[name]}>" for name in rule.sentences
            )
            tagged = F.regexp_replace(tagged, pattern, f"[{rule_id}]")
        matched_rule_ids = F.regexp_extract_all(tagged, F.lit(r"\[(\d+)]")).cast(
            "array<int>"
        )
        return let(
            matched_rule_ids,
            lambda ids: _build_scan_result(
                ids, rules, F.regexp_count(encoded, F.lit("<"))
            ),
        )

    return with_struct_fields(documents, let(sequence, apply_rules))


def _normalise_sentence(sentence: Column) -> Column:
    words = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}\p{N}]+(?:v(?=\d))?", " "
    )
    return F.regexp_replace(
        F.replace(words, F.lit("licenc"), F.lit("licens")),
        "|".join(_VARIABLE_PARTS),
        "",
    )


def _build_sentence_lookup(
    documents: DataFrame, sentences: Mapping[str, Sequence[str]]
) -> tuple[Callable, int, str]:
    """Return a lookup function, the maximum word count of a known sentence, and a suffix pattern.

    The function maps a lowercase sentence to its token, or null if it is unknown. The pattern matches the
    token of a sentence that is only a suffix of the known sentence before it.
    """
    tokens = [
        f"<{sentence_id}>"
        for sentence_id, variants in enumerate(sentences.values())
        for _ in variants
    ]
    variants = [
        variant.lower() for variants in sentences.values() for variant in variants
    ]
    keys = (
        documents.sparkSession.sql("values (0)")
        .select(F.transform(F.lit(variants), _normalise_sentence))
        .first()[0]
    )
    token_by_key = dict(zip(keys, tokens))
    if any(token_by_key[key] != token for key, token in zip(keys, tokens)):
        raise ValueError(
            "Two licence sentences have wordings that are equal once normalised."
        )
    token_map = F.map_from_arrays(
        F.lit(list(token_by_key)), F.lit(list(token_by_key.values()))
    )

    def lookup_token(sentence: Column) -> Column:
        return let(
            _normalise_sentence(sentence),
            lambda key: F.when(key.isin(list(token_by_key)), token_map[key]),
        )

    max_words = (
        max(len(re.findall(r"\w+", variant)) for variant in variants) + _MAX_NAME_WORDS
    )
    suffix_patterns = [
        f"(?<={token_by_key[key]}){token_by_key[suffix]}"
        for key, suffix in permutations(token_by_key, 2)
        if key.endswith(suffix)
    ]
    return lookup_token, max_words, f"(?=<)(?:{'|'.join(suffix_patterns)})"


def _encode_sentence_sequence(
    lookup_token: Callable[[Column], Column], max_words: int, suffix_pattern: str
) -> Column:
    def encode_lines(lines: Column) -> Column:
        """Encode known sentences that start at any line and span either that line alone or all remaining lines."""

        def match_from_line(line: Column, index: Column) -> Column:
            n_remaining = F.size(lines) - index
            remainder = F.array_join(F.slice(lines, index + 1, n_remaining), " ")
            return F.coalesce(
                F.when(n_remaining.between(2, max_words), lookup_token(remainder)),
                lookup_token(line),
            )

        return F.array_join(F.array_distinct(F.transform(lines, match_from_line)), "")

    sentences = F.split(F.lower(text_or_empty()), _SENTENCE_END)
    tokens = F.transform(
        sentences, lambda sentence: let(F.split(sentence, "\n"), encode_lines)
    )
    return F.regexp_replace(F.array_join(tokens, ";"), suffix_pattern, "")


def _build_scan_result(
    matched_rule_ids: Column, rules: Sequence[LicenseRule], n_sentences: Column
) -> Column:
    categories = ["none", RESERVED, *CATEGORIES]
    names = F.lit([rule.license for rule in rules])
    ranks = F.lit([categories.index(rule.category) for rule in rules])
    max_rank = F.coalesce(
        F.array_max(F.transform(matched_rule_ids, lambda rule_id: ranks[rule_id])),
        F.lit(0),
    )
    return F.struct(
        F.array_distinct(
            F.transform(matched_rule_ids, lambda rule_id: names[rule_id])
        ).alias("licenses"),
        F.lit(categories)[max_rank].alias("category"),
        n_sentences.cast("bigint").alias("n_license_sentences"),
    )
