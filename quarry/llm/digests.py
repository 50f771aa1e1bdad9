"""xxhash64 and CRC-32 of many byte strings of one buffer at once.

The strings are ``data[starts: starts + lengths]``; ``data`` ends with at least eight spare
bytes. Numpy takes the same step of all strings together, so no string costs a Python call.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
# The five primes of xxhash64.
P1, P2, P3, P4, P5 = (U(11400714785074694791), U(14029467366897019727), U(1609587929392839161),
                      U(9650029242287828579), U(2870177450012600261))


def longs(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` on, as little-endian numbers."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))


def turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << U(bits)) | (x >> U(64 - bits))


def absorb(state: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return turn(state + lane * P2, 31) * P1


def xxhash64(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The xxhash64 of each string, with seed 0."""
    view, at = longs(data), starts.copy()
    out = np.full(len(starts), P5)
    long = np.flatnonzero(lengths >= 32)
    if len(long):
        with np.errstate(over="ignore"):
            state = [np.full(len(long), v) for v in (P1 + P2, P2, U(0), U(0) - P1)]
        left, active = lengths[long] // 32, np.arange(len(long))
        while len(active):
            place = at[long[active]]
            for k in range(4):
                state[k][active] = absorb(state[k][active], view[place + 8 * k])
            at[long[active]] += 32
            left[active] -= 1
            active = active[left[active] > 0]
        mixed = sum(turn(s, bits) for s, bits in zip(state, (1, 7, 12, 18), strict=True))
        for s in state:
            mixed = (mixed ^ absorb(U(0), s)) * P1 + P4
        out[long] = mixed
    out += lengths.astype(np.uint64)
    rest = lengths % 32
    while len(some := np.flatnonzero(rest >= 8)):
        out[some] = turn(out[some] ^ absorb(U(0), view[at[some]]), 27) * P1 + P4
        at[some] += 8
        rest[some] -= 8
    some = np.flatnonzero(rest >= 4)
    out[some] = turn(out[some] ^ (view[at[some]] & U(0xFFFFFFFF)) * P1, 23) * P2 + P3
    at[some] += 4
    rest[some] -= 4
    while len(some := np.flatnonzero(rest)):
        out[some] = turn(out[some] ^ data[at[some]] * P5, 11) * P1
        at[some] += 1
        rest[some] -= 1
    out = (out ^ (out >> U(33))) * P2
    out = (out ^ (out >> U(29))) * P3
    return out ^ (out >> U(32))


def crc_table() -> np.ndarray:
    """CRC-32 of single bytes, from the polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC = crc_table()


def crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each string. By length, the strings that go on are always the last ones."""
    order = np.argsort(lengths.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else lengths, kind="stable")
    begin, sizes = starts[order], lengths[order]
    state = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(int(sizes[-1]) if len(sizes) else 0):
        first = np.searchsorted(sizes, k, side="right")
        now = state[first:]
        state[first:] = CRC[(now & np.uint32(255)) ^ data[begin[first:] + k]] ^ (now >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    return out
