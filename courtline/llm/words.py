"""Words of many texts at once, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from courtline.llm.shingles import LOWER, SPACE

CHUNK = 2**21  # bytes split at a time, which bounds the memory beside the texts themselves


def byte_table(separators: list[tuple[int, int]]) -> np.ndarray:
    """For each byte what stands for it in a word: A-Z as a-z, then 0 for bytes in the ranges of ``separators``."""
    kept = np.arange(256, dtype=np.uint8)
    for first, last in separators:
        kept[first : last + 1] = 0
    return kept[LOWER]


def _end_of_part(text: np.ndarray, chunk: int) -> int:
    """Where to end the first part of a long text: after white space, the last in the chunk or else the next one."""
    spaces = np.flatnonzero(SPACE[text[:chunk]])
    if len(spaces):
        return int(spaces[-1]) + 1
    later = np.flatnonzero(SPACE[text[chunk:]])
    return chunk + int(later[0]) + 1 if len(later) else len(text)


def text_parts(texts: pa.Array, chunk: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Adjoining texts of a column: the first one's number, their bytes, and where each ends among these bytes.

    A text longer than ``chunk`` comes in several parts, cut after white
    space.  Null counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + chunk, "right")) - 1)
        part = text[ends[first] : ends[last]]
        while len(part) > chunk:
            end = _end_of_part(part, chunk)
            yield first, part[:end], np.array([end])
            part = part[end:]
        yield first, part, np.array([len(part)]) if last == first + 1 else ends[first + 1 : last + 1] - ends[first]
        first = last


def words_of(text: np.ndarray, ends: np.ndarray, table: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words of adjoining texts, spelled by ``table``, and the number of the text that each lies in."""
    spelled = table[text]
    inside = spelled > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = ends[ends < len(text)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    letters = spelled[inside]
    offsets = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words, np.searchsorted(ends, starts, "right")
