"""Word shingles of many texts at once, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5  # words in a shingle
CHUNK = 2**18  # bytes hashed at a time, which bounds the memory beside the text itself

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_draw = np.random.default_rng(5)
_BYTE = _draw.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _draw.integers(0, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP, CHUNK + 1), _powers(_STEP_INVERSE, CHUNK + 1)


def _word_hashes(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of adjoining texts, and after which word each text ends; A-Z count as a-z."""
    up, down = (_UP, _DOWN) if len(text) <= CHUNK else (_powers(_STEP, len(text) + 1), _powers(_STEP_INVERSE, len(text) + 1))
    gap = np.ones(len(text) + 2, bool)  # gap[i + 1]: byte i is white space
    gap[1:-1] = SPACE[text]
    inside = ~gap[1:-1]
    before, after = gap[:-2].copy(), gap[2:].copy()
    edges = ends[(ends > 0) & (ends < len(text))]
    before[edges] = True
    after[edges - 1] = True
    starts, stops = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_BYTE[LOWER[text]] * up[: len(text)], out=sums[1:])
    hashes = _mixed((sums[stops] - sums[starts]) * down[starts] + (stops - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, ends)


def _long_text_words(text: np.ndarray) -> np.ndarray:
    """Word hashes of one text of any length, a chunk at a time; chunks end at white space."""
    found, start = [], 0
    while start < len(text):
        end = min(start + CHUNK, len(text))
        while end < len(text) and not SPACE[text[end - 1]]:
            spaces = np.flatnonzero(SPACE[text[start:end]])
            end = start + int(spaces[-1]) + 1 if len(spaces) else min(end + CHUNK, len(text))
        found.append(_word_hashes(text[start:end], np.array([end - start]))[0])
        start = end
    return np.concatenate(found)


def _joined(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    count = max(0, len(words) - width + 1)
    sums = np.full(count, width, np.uint64)
    for i in range(width):
        sums += words[i : i + count] * _PLACE[i]
    return _mixed(sums)


def _of_texts(words: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Shingles of adjoining texts, repeats included, from their words."""
    whole = _joined(words, WORDS)
    starts = np.concatenate([[0], ends[:-1]])
    return [whole[a : b - WORDS + 1] if b - a >= WORDS else _joined(words[a:b], b - a)[: b - a] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def shingle_lists(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Shingle hashes of a string column, repeats included, for some texts at a time; null counts as empty.

    A text of fewer than five words is one shingle; one without words has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
        piece, stops = text[ends[first] : ends[last]], ends[first + 1 : last + 1] - ends[first]
        if len(piece) > CHUNK:
            words = _long_text_words(piece)
            yield _of_texts(words, np.array([len(words)]))
        else:
            yield _of_texts(*_word_hashes(piece, stops))
        first = last


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a string column."""
    for lists in shingle_lists(texts):
        for found in lists:
            found = np.sort(found)
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A hash for each string of a column; the strings hold no white space."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    out, first = np.zeros(len(strings), np.uint64), 0
    while first < len(strings):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK, "right")) - 1)
        filled = np.flatnonzero(np.diff(ends[first : last + 1])) + first
        if len(filled):
            piece = np.frombuffer(data, np.uint8)[ends[first] : ends[last]]
            out[filled] = _word_hashes(piece, ends[first + 1 : last + 1] - ends[first])[0]
        first = last
    return out
