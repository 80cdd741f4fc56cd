"""Cleaning texts line by line, then rejecting documents that lose too much.

Each line is tested for symbols, shouting, navigation, repetition and
boilerplate. Lines that fail are removed; a document is kept if enough of its
text is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.llm.words import ALPHANUMERIC, Words, keyed, map_batches, plain_texts, split_texts

#: Phrases of site furniture rather than of a page's text.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "sign in",
    "log in",
    "share on facebook",
    "back to top",
    "click here",
)
#: Documents with fewer words are no running text.
LEAST_WORDS = 50
#: Share of a line's words in such phrases from which it is no text of its own.
MOST_BOILERPLATE = 0.25
_SYMBOLS = r"[#*$%&|<>]"
SCHEMA = (
    "doc_id long, text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_lines long, n_removed_lines long, lost_share double, base_failed boolean, kept boolean"
)


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def repeated_words(codes: np.ndarray, starts: np.ndarray, size: int = 3) -> np.ndarray:
    """Per text, the words that stand in a window of ``size`` words found twice or more in it.

    Windows are sorted by a hash, and neighbours with one hash are compared word by word.
    """
    out = np.zeros(len(codes), bool)
    if len(codes) >= size:
        owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
        number = len(codes) - size + 1
        key = np.zeros(number, np.uint64)
        for part in (owner[:number], *(codes[i : i + number].astype(np.uint64) for i in range(size))):
            key = (key ^ part) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        at = np.flatnonzero(owner[:number] == owner[size - 1 :])
        order = at[np.argsort(key[at])]
        same = owner[order[1:]] == owner[order[:-1]]
        for i in range(size):
            same &= codes[order[1:] + i] == codes[order[:-1] + i]
        twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
        for i in range(size):
            out[twice + i] = True
    return _per_text(out, starts)


def boilerplate_share(lines: pa.Array) -> np.ndarray:
    """Per line, the share of its words that stand in boilerplate phrases, compared as whole words."""
    words = split_texts(lines, ALPHANUMERIC)
    vocabulary = pc.replace_substring_regex(words.vocabulary, r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    owner, inside = words.owners(), np.zeros(len(words.codes), bool)
    for phrase in map(str.split, BOILERPLATE):
        number = max(0, len(inside) - len(phrase) + 1)
        found = owner[:number] == owner[len(owner) - number :]
        for i, word in enumerate(phrase):
            found &= pc.equal(vocabulary, word).to_numpy(zero_copy_only=False)[words.codes[i : i + number]]
        for i in range(len(phrase)):
            inside[np.flatnonzero(found) + i] = True
    return _per_text(inside, words.starts) / np.maximum(np.diff(words.starts), 1)


def failing_lines(lines: pa.Array, words: Words) -> np.ndarray:
    """Lines that break a rule; a line without words breaks none."""
    vocabulary = words.vocabulary
    count = np.maximum(np.diff(words.starts), 1)

    def share(of_word: pa.Array) -> np.ndarray:
        return words.sums(of_word.to_numpy(zero_copy_only=False)) / count

    decorated = share(pc.match_substring_regex(vocabulary, _SYMBOLS)) > 0.25
    exclaimed = share(pc.match_substring(vocabulary, "!!")) > 0.25
    shouted = (share(pc.utf8_is_upper(vocabulary)) > 0.7) & (count >= 5)
    navigation = share(pc.match_substring_regex(vocabulary, "^[|>/·•»-]+$")) > 0.2
    again = np.concatenate([[False], words.codes[1:] == words.codes[:-1]])
    again[words.starts[:-1][words.starts[:-1] < len(again)]] = False
    repetitive = (_per_text(again, words.starts) / count > 0.4) & (count >= 5)
    boilerplate = boilerplate_share(lines) >= MOST_BOILERPLATE
    return decorated | exclaimed | shouted | navigation | repetitive | boilerplate


def clean_lines(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Remove failing lines from every row's text and judge what is left.

    Returns doc_id, the remaining text, counts over the whole original text
    (words are runs without ASCII white space), the share of its word
    characters lost, and ``kept``: false if the text has under 50 words, if
    over half of them stand in repeated three-word windows, or if more than
    ``most_lost`` of it was removed. A null text counts as empty and isn't
    kept; rows are judged each for itself; other columns are ignored.
    """

    def judge(batch: pa.RecordBatch) -> dict:
        texts = plain_texts(batch.column("text"))
        split = pc.split_pattern(texts, "\n")
        lines, ends = split.flatten(), split.offsets.to_numpy()
        ends = ends - ends[0]
        words = split_texts(lines)
        starts = words.starts[ends]
        chars = words.sums(pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64))
        symbols = words.sums(pc.count_substring_regex(words.vocabulary, _SYMBOLS).to_numpy().astype(np.int64))
        n_words, word_chars = np.diff(starts), _per_text(chars, ends)
        repeats = repeated_words(words.codes, starts)

        filled = np.diff(words.starts) > 0
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        encoded = lines.dictionary_encode()
        distinct = np.unique((owner * len(encoded.dictionary) + encoded.indices.to_numpy())[filled])
        first = np.bincount(distinct // max(1, len(encoded.dictionary)), minlength=len(texts))

        failing = failing_lines(lines, words) & filled
        lost = _per_text(np.where(failing, chars, 0), ends) / np.maximum(word_chars, 1)
        left = np.concatenate([[0], np.cumsum(~failing)])[ends]
        remaining = pa.ListArray.from_arrays(pa.array(left, pa.int32()), lines.filter(pa.array(~failing)))
        failed = (n_words < LEAST_WORDS) | (100 * repeats > 50 * n_words)
        return {
            "doc_id": batch.column("doc_id"),
            "text": pc.binary_join(remaining, "\n"),
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": _per_text(symbols, ends),
            "n_dup_lines": _per_text(filled, ends) - first,
            "n_repeat_words": repeats,
            "n_lines": np.diff(ends),
            "n_removed_lines": _per_text(failing, ends),
            "lost_share": lost,
            "base_failed": failed,
            "kept": ~failed & (lost <= most_lost),
        }

    return map_batches(keyed(docs), judge, SCHEMA)
