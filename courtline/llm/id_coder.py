"""A context-mixing range coder for token ids, run on many blocks at once.

Every block starts from an empty model and can be decoded by itself.  Ids
are predicted in three orders: the id that followed the last two ids before,
the id that followed the last id before, and the block's own shares of
short and long ids.  Whether the first two predictions hold is coded with
chances that mix a slow estimate with one for the last few outcomes, and
both keep adapting.  An id that neither predicts is coded as its number of
bits, by those shares, and then its bits.

The blocks of a batch are the lanes of numpy arrays, so each step codes one
id of every block.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK = 8192  # ids in a block
LANES = 1536  # blocks coded at once, which bounds the memory of the models
WINDOW = 256  # steps prepared at once
MAX_BITS = 17  # ids are below 2**17
SLOTS = 2048  # remembered successors per order and block
OUTCOMES = 64  # contexts: whether each of the last six ids was predicted

_U = np.uint64
_FULL, _LEAST = 60, _U(2**44)  # bits of the coder's state, and the width below which a word is put out
_CHANCE = 12  # bits of a probability


class _Predictions:
    """What each lane has learned: successors of the last one and two ids, and how often they were right."""

    def __init__(self, lanes: int) -> None:
        self.slot_base = np.arange(lanes) * SLOTS
        self.outcome_base = np.arange(lanes) * OUTCOMES
        self.after_one = np.zeros(lanes * SLOTS, np.int32)
        self.after_two = np.zeros(lanes * SLOTS, np.int32)
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.outcomes = np.zeros(lanes, np.int64)
        self.slow = [np.full(lanes, 2**14, np.int32) for _ in range(2)]
        self.quick = [np.full(lanes * OUTCOMES, 2**14, np.int32) for _ in range(2)]

    def look(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids predicted from two ids and from one, and the chance of each in 2**12."""
        self.one = self.slot_base + (self.last & (SLOTS - 1))
        self.two = self.slot_base + ((self.last * 40503 + self.before) & (SLOTS - 1))
        self.context = self.outcome_base + self.outcomes
        chances = [((slow + 3 * quick[self.context]) >> 6).astype(_U) + _U(8) for slow, quick in zip(self.slow, self.quick, strict=True)]
        return self.after_two[self.two], self.after_one[self.one], *chances

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        for slow, quick, right in ((self.slow[0], self.quick[0], by_two), (self.slow[1], self.quick[1], by_one)):
            goal = right * np.int32(2**16 - 2**10)
            slow += (goal - slow) >> 6
            held = quick[self.context]
            quick[self.context] = held + ((goal - held) >> 4)
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.last, self.before = ids, self.last
        self.outcomes = (self.outcomes * 2 + (by_two | by_one)) & (OUTCOMES - 1)


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def _length_shares(ids: np.ndarray) -> np.ndarray:
    """Per block, the share of ids of each bit length in 2**12; none is 0."""
    lanes, steps = ids.shape
    counts = np.zeros(lanes * (MAX_BITS + 1), np.int64)
    for start in range(0, steps, WINDOW):
        lengths = _bit_lengths(ids[:, start : start + WINDOW])
        counts += np.bincount((lengths + np.arange(lanes)[:, None] * (MAX_BITS + 1)).ravel(), minlength=len(counts))
    shares = 1 + counts.reshape(lanes, -1) * (2**_CHANCE - MAX_BITS - 1) // steps
    shares[np.arange(lanes), shares.argmax(axis=1)] += 2**_CHANCE - shares.sum(axis=1)
    return shares.astype("<u2")


def _encode_lanes(ids: np.ndarray) -> list[bytes]:
    """``ids``: one row per block.  Codes every row to its end."""
    lanes, steps = ids.shape
    lane, model = np.arange(lanes), _Predictions(lanes)
    shares = _length_shares(ids)
    sums = np.cumsum(shares, axis=1, dtype=_U)
    low, width = np.zeros(lanes, _U), np.full(lanes, 2**_FULL - 1, _U)
    out, at = np.zeros((lanes, 3 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    for coded in range(steps):
        step = coded % WINDOW
        if step == 0:
            window = ids[:, coded : coded + WINDOW].astype(np.int64)
            lengths = _bit_lengths(window)
            share = np.take_along_axis(shares, lengths, 1).astype(_U).T.copy()
            below = np.take_along_axis(sums, lengths, 1).T - share
            rest = np.maximum(lengths - 1, 0).astype(_U).T.copy()
            window = window.T.copy()
            tail = window.astype(_U) & ((_U(1) << rest) - _U(1))
        now = window[step]
        guess_two, guess_one, chance_two, chance_one = model.look()
        by_two = now == guess_two
        by_one = (now == guess_one) & ~by_two
        first = (width >> _U(_CHANCE)) * chance_two
        second = ((width - first) >> _U(_CHANCE)) * chance_one
        spelled = width - first - second
        unit = spelled >> _U(_CHANCE)
        bit = (unit * share[step]) >> rest[step]
        low += np.where(by_two, _U(0), np.where(by_one, first, first + second + unit * below[step] + bit * tail[step]))
        width = np.where(by_two, first, np.where(by_one, second, bit))
        model.learn(now, by_two, by_one)
        carried = np.flatnonzero(low >> _U(_FULL))
        if len(carried):
            low[carried] &= _U(2**_FULL - 1)
            place = at[carried] - 1
            while len(carried):
                out[carried, place] += 1
                over = out[carried, place] == 0
                carried, place = carried[over], place[over] - 1
        short = np.flatnonzero(width < _LEAST)
        while len(short):
            value = low[short]
            out[short, at[short]] = value >> _U(_FULL - 16)
            at[short] += 1
            low[short] = (value & _U(2 ** (_FULL - 16) - 1)) << _U(16)
            width[short] <<= _U(16)
            short = short[width[short] < _LEAST]
    for _ in range(4):
        out[lane, at] = low >> _U(_FULL - 16)
        low = (low & _U(2 ** (_FULL - 16) - 1)) << _U(16)
        at += 1
    return [head.tobytes() + row[:n].astype("<u2").tobytes() for head, row, n in zip(shares, out, at, strict=True)]


def _decode_lanes(blocks: list[bytes], steps: int) -> np.ndarray:
    lanes, head = len(blocks), 2 * (MAX_BITS + 1)
    lane, model = np.arange(lanes), _Predictions(lanes)
    shares = np.stack([np.frombuffer(block[:head], "<u2") for block in blocks]).astype(np.int64)
    begins = np.cumsum(shares, axis=1) - shares
    length_of = np.repeat(np.tile(np.arange(MAX_BITS + 1), lanes), shares.ravel())  # 2**12 entries per lane
    shares, begins = shares.ravel().astype(_U), begins.ravel().astype(_U)
    words = np.zeros((lanes, max(map(len, blocks)) // 2 + 3 * steps + 8), np.uint16)  # lanes that are done read zeros
    for row, block in zip(words, blocks, strict=True):
        row[: (len(block) - head) // 2] = np.frombuffer(block[head:], "<u2")
    code, at = np.zeros(lanes, _U), np.full(lanes, 4)
    for i in range(4):
        code = (code << _U(16)) | words[:, i]
    code >>= _U(64 - _FULL)
    held = words[:, 3].astype(_U) & _U(2 ** (64 - _FULL) - 1)  # bits of the last word that do not fit yet
    width = np.full(lanes, 2**_FULL - 1, _U)
    ids = np.zeros((steps, lanes), np.int32)
    for step in range(steps):
        guess_two, guess_one, chance_two, chance_one = model.look()
        first = (width >> _U(_CHANCE)) * chance_two
        second = ((width - first) >> _U(_CHANCE)) * chance_one
        unit = (width - first - second) >> _U(_CHANCE)
        by_two = code < first
        by_one = ~by_two & (code < first + second)
        spelled = np.where(by_two | by_one, _U(0), code - first - second)
        reached = np.minimum(spelled // unit, _U(2**_CHANCE - 1)).astype(np.int64)
        length = length_of[lane * 2**_CHANCE + reached]
        entry = lane * (MAX_BITS + 1) + length
        rest = np.maximum(length - 1, 0).astype(_U)
        bit = (unit * shares[entry]) >> rest
        spelled -= unit * begins[entry]
        tail = np.minimum(spelled // bit, (_U(1) << rest) - _U(1))
        number = np.where(length > 0, (_U(1) << rest) + tail, _U(0)).astype(np.int64)
        now = np.where(by_two, guess_two, np.where(by_one, guess_one, number))
        code = np.where(by_two, code, np.where(by_one, code - first, spelled - bit * tail))
        width = np.where(by_two, first, np.where(by_one, second, bit))
        ids[step] = now
        model.learn(now, by_two, by_one)
        short = np.flatnonzero(width < _LEAST)
        while len(short):
            word = words[short, at[short]].astype(_U)
            code[short] = (code[short] << _U(16)) | (held[short] << _U(_FULL - 48)) | (word >> _U(64 - _FULL))
            held[short] = word & _U(2 ** (64 - _FULL) - 1)
            at[short] += 1
            width[short] <<= _U(16)
            short = short[width[short] < _LEAST]
    return ids.T


def encode(ids: np.ndarray) -> list[bytes]:
    """``ids`` in blocks of ``BLOCK``: 4 bytes with the number of ids, 4 with their checksum, then the code."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**MAX_BITS:
        raise ValueError(f"ids must be from 0 to {2**MAX_BITS - 1}")
    blocks = []
    for start in range(0, len(ids), BLOCK * LANES):
        piece = ids[start : start + BLOCK * LANES]
        steps = min(BLOCK, len(piece))
        rows = np.zeros(-(-len(piece) // steps) * steps, np.int32)
        rows[: len(piece)] = piece
        for i, code in enumerate(_encode_lanes(rows.reshape(-1, steps))):
            own = piece[i * steps : (i + 1) * steps].astype("<u4")
            blocks.append(np.array([len(own), crc32(own)], "<u4").tobytes() + code)
    return blocks


def decode(blocks: list[bytes]) -> np.ndarray:
    """The ids of blocks in a row.  A block whose checksum does not match is an error."""
    found = []
    for start in range(0, len(blocks), LANES):
        some = blocks[start : start + LANES]
        heads = [np.frombuffer(block[:8], "<u4") for block in some]
        rows = _decode_lanes([block[8:] for block in some], max(int(n) for n, _ in heads))
        for i, ((n, checksum), row) in enumerate(zip(heads, rows, strict=True)):
            ids = row[: int(n)].astype("<u4")
            if crc32(ids) != int(checksum):
                raise ValueError(f"block {start + i} is damaged")
            found.append(ids)
    return np.concatenate(found) if found else np.zeros(0, "<u4")
