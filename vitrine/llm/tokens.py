"""Token ids of whole texts from a trained tokenizer file.

Encoding a text with the tokenizers library costs about a microsecond a byte,
nearly all of it in merging the same words again. Here each worker encodes a
distinct word once and strings the stored ids together. That gives the ids of
the whole text for tokenizers that drop white space and never merge across it
or between letters and punctuation.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vitrine.llm.words import LOWERED, Words, gather, split_texts

#: Distinct words that a worker remembers; beyond it, only those stay that the next texts have as well.
#: Workers live on after a task, and so does this memory.
REMEMBERED = 150_000
# A letter and the punctuation after it are separate for the tokenizer; parting them leaves fewer distinct words.
_PARTED = r"([a-z])([.,!?;:&%$*#])"
_known: dict[str, tuple] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoder(path: str) -> tuple:
    if path not in _known:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        _known[path] = Tokenizer.from_file(path), {}
    return _known[path]


def word_ids(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word, strung together, and where each word's begin."""
    tokenizer, seen = _encoder(path)
    if len(seen) > REMEMBERED:
        again = {w: seen[w] for w in words if w in seen}
        seen.clear()
        seen.update(again)
    new = [w for w in words if w not in seen]
    for start in range(0, len(new), 10_000):
        part = new[start : start + 10_000]
        for word, encoding in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False), strict=True):
            seen[word] = array("I", encoding.ids).tobytes()
    found = [seen[w] for w in words]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    return np.frombuffer(b"".join(found), np.uint32), np.concatenate([[0], np.cumsum(sizes)])


def with_end(texts: pa.Array) -> Words:
    """The texts' chunks for the tokenizer, with a last chunk of code ``len(vocabulary)`` for the end id."""
    parted = pc.replace_substring_regex(pc.ascii_lower(texts.cast(pa.string()).fill_null("")), _PARTED, r"\1 \2")
    words = split_texts(parted, LOWERED)
    starts = words.starts + np.arange(len(words.starts))
    codes = np.full(starts[-1], len(words.vocabulary), np.int32)
    inside = np.ones(len(codes), bool)
    inside[starts[1:] - 1] = False
    codes[inside] = words.codes
    return Words(codes, starts, words.vocabulary)


def encode(texts: pa.Array, path: str, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end``, and where each text's ids begin."""
    words = with_end(texts)
    ids, starts = word_ids(words.vocabulary.to_pylist(), path)
    ids, starts = np.append(ids, np.uint32(end)), np.append(starts, len(ids) + 1)
    out, begins = gather(ids, starts, words.codes)
    return out, begins[words.starts]
