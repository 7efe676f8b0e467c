"""Lexicon and regex labeling functions that produce noisy toxicity votes.

A lexicon is a list of *cues*: a lowercase word such as ``idiot``, a stem such as ``idiot*`` that matches
any word with that prefix, or ``idiot*+``, which matches when different forms of the stem occur close together.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from molkin.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words

STEM_LENGTHS = (4, 5, 6, 7)

# A stem is dense if two distinct words share it within a window of this many words, i.e. one word in 200.
_DENSE_WINDOW = 400
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"

# Common abusive terms in English, by category.
LEXICONS = {
    "stupidity": "idiot* moron* imbecil* cretin* stupid dumbass dimwit halfwit".split(),
    "contempt": "loser losers pathetic worthless clown clowns disgusting despicable".split(),
    "dehumanising": "scum scumbag* trash filth vermin subhuman".split(),
    "profanity": "fuck* shit shitty bullshit asshole* bitch* bastard* dickhead".split(),
}

# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such |just )?(?:an? )?(?:fool|liar|joke|disgrace|freak|pig)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna) (?:kill|hurt|destroy) you\b|\bkill yourself\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|nobody likes you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n)",
}


class LabelingFunctions(NamedTuple):
    """Named lexicons and RE2 patterns. Each votes toxic when a text matches one of its cues or its pattern."""

    lexicons: Mapping[str, Sequence[str]] = LEXICONS
    patterns: Mapping[str, str] = PATTERNS

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def observe(
        self, texts: pa.Array, cues: Sequence[str] = ()
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vote matrix for ``texts``, plus the row index and cue index of each match against ``cues``."""
        matches = extract_cues(
            texts,
            [*cues, *(cue for lexicon in self.lexicons.values() for cue in lexicon)],
        )
        row_indices = matches["row"].to_numpy()

        def get_cue_indices(target_cues: Sequence[str]) -> np.ndarray:
            return (
                pc.index_in(matches["cue"], pa.array(target_cues, pa.large_string()))
                .fill_null(-1)
                .to_numpy()
            )

        lexicon_votes = (
            np.isin(np.arange(len(texts)), row_indices[get_cue_indices(lexicon) >= 0])
            for lexicon in self.lexicons.values()
        )
        pattern_votes = (
            np.array(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        )
        cue_indices = get_cue_indices(cues)
        return (
            np.column_stack([*lexicon_votes, *pattern_votes]),
            row_indices[cue_indices >= 0],
            cue_indices[cue_indices >= 0],
        )


def extract_cues(texts: pa.Array, target_cues: Sequence[str] | None = None) -> pa.Table:
    """Return the distinct cues in each text as ``row, cue``, sorted by row.

    All cues are extracted by default. With ``target_cues``, the result includes every match for those
    cues, but may also contain others.
    """
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        NOT_ALPHANUMERIC,
    )
    word_radix = len(words.vocabulary) + 1
    cue_tables = []
    word_rows, word_ids = np.divmod(
        pd.unique(words.owners * word_radix + words.ids), word_radix
    )
    for stem_length, terms in _iter_words_and_stems(words.vocabulary):
        wildcard = "*" if stem_length else ""
        if target_cues is None:
            target_terms = pc.unique(terms).drop_null()
        else:
            target_terms = pa.array(
                [
                    cue.rstrip("*+")
                    for cue in target_cues
                    if ("*" in cue) == bool(stem_length)
                ],
                terms.type,
            )
        term_id_by_word = pc.index_in(terms, target_terms).fill_null(-1).to_numpy()
        term_radix = len(target_terms) + 1
        term_ids = term_id_by_word[word_ids]
        pairs_by_suffix = {wildcard: (word_rows * term_radix + term_ids)[term_ids >= 0]}
        if stem_length:
            match_rows, match_term_ids = _find_nearby_stem_variants(
                words, term_id_by_word
            )
            pairs_by_suffix["*+"] = match_rows * term_radix + match_term_ids
        for suffix, encoded_pairs in pairs_by_suffix.items():
            match_rows, match_term_ids = np.divmod(
                np.sort(pd.unique(encoded_pairs)), term_radix
            )
            cue_tables.append(
                pa.table(
                    {
                        "row": match_rows,
                        "cue": _append_suffix(target_terms, suffix).take(
                            match_term_ids
                        ),
                    }
                )
            )
    return pa.concat_tables(cue_tables).combine_chunks().sort_by("row")


def _find_nearby_stem_variants(
    words: TokenizedTexts, stem_id_by_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and stem ids where consecutive occurrences of a stem are different words within one window."""
    positions = np.flatnonzero((stem_id_by_word >= 0)[words.ids])
    positions = positions[
        np.argsort(stem_id_by_word[words.ids[positions]], kind="stable")
    ]
    row_indices = words.owners[positions]
    word_ids = words.ids[positions]
    stem_ids = stem_id_by_word[word_ids]
    is_dense = (
        (np.diff(stem_ids) == 0)
        & (np.diff(row_indices) == 0)
        & (np.diff(word_ids) != 0)
        & (np.diff(positions) < _DENSE_WINDOW)
    )
    return row_indices[1:][is_dense], stem_ids[1:][is_dense]


def _iter_words_and_stems(
    vocabulary: pa.Array,
) -> Iterator[tuple[int | None, pa.Array]]:
    """Yield ``(None, words)``, then ``(length, stems)`` for each stem length, with null for words that are too short."""
    yield None, vocabulary
    word_lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        yield length, pc.if_else(
            pc.less(word_lengths, length),
            None,
            pc.utf8_slice_codeunits(vocabulary, 0, length),
        )


def _append_suffix(terms: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(
        terms, pa.scalar(suffix, terms.type), pa.scalar("", terms.type)
    )
