"""Tokenising a column of texts through its distinct words.

Subword vocabularies never merge across a single space between words, so a
word has the same ids wherever it stands.  Each distinct word of a batch is
encoded once by the tokenizer library and its ids are then copied to every
place where it occurs.  Texts with runs of spaces are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Encoder = Callable[[list[str]], list[list[int]]]

# Steps that bound the memory beside the texts and their ids.
ENCODED_AT_ONCE = 2**14  # strings whose ids are held as Python numbers
PLACED_AT_ONCE = 2**18  # words whose ids are copied

CHUNK_CHARS = 2**22  # longer texts are encoded in chunks of about this many characters
WORD_GAP = re.compile(r"(?<=\S) (?=\S)")


def _flat(encode: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(texts), ENCODED_AT_ONCE):
        lists = encode(texts.slice(start, ENCODED_AT_ONCE).to_pylist())
        sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
        ids.append(np.fromiter((i for found in lists for i in found), np.int32, int(sizes[-1].sum())))
    return np.concatenate(ids), np.concatenate(sizes)


def _laid_out(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ids of entry ``places[0]``, then those of ``places[1]`` and so on; entries lie in ``ids`` one after another."""
    begins, counts = np.cumsum(sizes) - sizes, sizes[places]
    out, filled = np.empty(int(counts.sum()), np.int32), 0
    for start in range(0, len(places), PLACED_AT_ONCE):
        some = counts[start : start + PLACED_AT_ONCE]
        ends = np.cumsum(some)
        from_there = np.repeat(begins[places[start : start + PLACED_AT_ONCE]] - (ends - some), some)
        out[filled : filled + len(from_there)] = ids[from_there + np.arange(len(from_there))]
        filled += len(from_there)
    return out


def _encode(texts: pa.Array, encode: Encoder, space: str, edges: bool) -> tuple[np.ndarray, np.ndarray]:
    whole = pc.match_substring(texts, "  ")
    if edges:
        whole = pc.or_(whole, pc.or_(pc.starts_with(texts, " "), pc.ends_with(texts, " ")))
    split = pc.split_pattern(pc.if_else(whole, pa.scalar("", pa.large_string()), texts), " ")
    starts = np.asarray(split.offsets)[:-1] - split.offsets[0].as_py()
    words = split.flatten().dictionary_encode()
    places = np.array(words.indices, np.int64)
    firsts = pc.if_else(whole, texts, split.flatten().take(pa.array(starts)))
    inner, inner_sizes = _flat(lambda some: encode([space + w for w in some]), words.dictionary)
    first, first_sizes = _flat(encode, firsts)
    places[starts] = len(inner_sizes) + np.arange(len(starts))
    sizes = np.concatenate([inner_sizes, first_sizes])
    return _laid_out(np.concatenate([inner, first]), sizes, places), np.add.reduceat(sizes[places], starts)


def _cut(text: str, space: str) -> list[str]:
    """A very long text in chunks that end where a word ends; each chunk encodes as it does within the text."""
    chunks, start = [], 0
    while len(text) - start > CHUNK_CHARS:
        found = WORD_GAP.search(text, start + CHUNK_CHARS)
        if not found:
            break
        chunks.append(text[start : found.start()])
        start = found.start() + (0 if space else 1)
    return [*chunks, text[start:]]


def encode_column(texts: pa.Array, encode: Encoder, space: str, edges: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has; null counts as empty.

    ``space`` is put before a word that follows another when it is encoded
    by itself.  ``edges``: whether a space at the start or end of a text
    also calls for encoding it whole.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    if (pc.max(pc.utf8_length(texts)).as_py() or 0) <= CHUNK_CHARS:
        return _encode(texts, encode, space, edges)
    ids, sizes = [], []
    for text in texts.to_pylist():
        parts = [_encode(pa.array([chunk], pa.large_string()), encode, space, edges)[0] for chunk in _cut(text, space)]
        ids += parts
        sizes.append(sum(map(len, parts)))
    return np.concatenate(ids), np.array(sizes, np.int64)
