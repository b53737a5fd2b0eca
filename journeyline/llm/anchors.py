"""Anchors: few positions of a sequence, chosen by content alone.

Every window of ``length`` symbols holds the ``gram`` symbols with the smallest
hash among its own; that position is the window's anchor. Two equal windows
have equal anchors at equal offsets, so whatever repeats can be found by
comparing anchors (about one position in twenty) instead of all positions.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` symbols (a power of two) that start at each position."""
    hashes, width = codes, 1
    while width < gram:
        hashes = mixed(hashes[:-width] * _MIX2 + hashes[width:])
        width *= 2
    return hashes


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchor_positions(codes: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``length`` symbols.

    Several texts may follow each other in ``codes``: a window inside one text
    keeps its anchor, and windows across a border only add a few more.
    """
    if len(codes) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    width = length - gram + 1
    hashes = gram_hashes(codes, gram)
    smallest = _sliding(hashes, width, np.minimum)
    border = np.zeros(width - 1, np.uint64)
    reach = _sliding(np.concatenate([border, smallest, border]), width, np.maximum)
    found = np.flatnonzero(reach == hashes)
    return found, hashes[found]
