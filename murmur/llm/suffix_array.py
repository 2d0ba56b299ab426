"""Suffix array of a byte string by two-stage sorting, exact to a given depth."""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))  # of runs of one byte
    after = np.append(text[ends[:-1] + 1], 0).astype(np.int16)
    after[-1] = -1  # the empty suffix
    return np.repeat(text[ends] < after, np.diff(ends, prepend=-1))


def directly_sorted(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in order of the ``depth`` bytes that follow, sorted bucket by bucket."""
    text = np.frombuffer(data + b"\0", np.uint8).astype(np.uint16)
    pairs = text[starts] * np.uint16(256) + text[starts + 1]
    order = np.argsort(pairs, kind="stable")
    starts, pairs = starts[order], pairs[order]
    buckets = np.split(starts, np.flatnonzero(np.diff(pairs)) + 1)
    return np.concatenate([sorted(b.tolist(), key=lambda i: data[i : i + depth]) for b in buckets]).astype(np.int64)


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in order; those that share ``depth`` bytes may stand in any order.

    Only suffixes smaller than their successor are compared. Any other suffix is its first byte
    and a smaller suffix. So a scan over the buckets of first bytes, in order, meets that smaller
    one first, and the order in which it does is the order of the suffixes before them.
    """
    if not data:
        return np.empty(0, np.int64)
    text = np.frombuffer(data, np.uint8)
    small = np.flatnonzero(smaller_than_next(text))
    small = directly_sorted(data, small, depth) if len(small) else small
    edges = np.searchsorted(text[small], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # before the empty suffix
    buckets = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.empty(0, np.int64)
        larger = []
        while len(wave):  # each wave has one more byte of a run
            larger.append(wave)
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
        bucket = np.concatenate([*larger, small[edges[byte] : edges[byte + 1]]])
        buckets.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(before[order], cuts) if len(before) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(buckets).astype(np.int64)


def shares_prefix(data: bytes, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in ``order`` has ``length`` bytes in common with the one before it.

    ``length`` is a multiple of eight, and every suffix has that many bytes.
    """
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    shared = np.zeros(len(order), bool)
    left = np.arange(1, len(order))
    for at in range(0, length, 8):
        left = left[words[order[left] + at] == words[order[left - 1] + at]]
    shared[left] = True
    return shared
