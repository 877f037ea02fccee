"""Executor-side log-frequency Bloom filter (Talbot and Osborne, EMNLP 2007).

A count is quantised down to a level on a logarithmic scale, and its key is inserted once for each
level up to that one. A lookup probes successive levels until the first miss. The error is
one-sided: a level is never underestimated, and the probability of overestimating it by `k` is the
false-positive rate to the power `k`.

Keys are reduced to 32-bit fingerprints within a shard, which halves the size of a shuffled probe.
With a million keys, about one in 4,000 collides with another and returns the higher of their levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from farelake.llm.arrays import mix64

MAX_LEVEL = 255

# An entry sets five bits of one 64-bit word, so a probe costs one memory access.
_BIT_FIELDS = (0, 6, 12, 18, 24)


def _level_lower_bounds(base: float) -> np.ndarray:
    return np.unique(np.ceil(base ** np.arange(math.ceil(math.log(2**63, base)) + 1)))


def quantise(counts: np.ndarray, base: float) -> np.ndarray:
    """Map counts to log-scale levels: 0 for 0, 1 for 1, then one level per factor of `base`."""
    return np.searchsorted(_level_lower_bounds(base), counts, side="right").astype(
        np.uint8
    )


def representative_counts(base: float) -> np.ndarray:
    """Return the geometric mean of the minimum and maximum count for each level."""
    lower_bounds = _level_lower_bounds(base)
    geometric_means = np.concatenate(
        ([0], np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)))
    )
    return np.pad(geometric_means, (0, MAX_LEVEL + 1 - len(geometric_means)), "edge")


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign keys to shards by range, so sorted keys have sorted shard ids."""
    return ((keys >> 32) * n_shards >> 32).view(np.int64)


def to_short_keys(keys: np.ndarray) -> np.ndarray:
    """Reduce keys to the 32-bit fingerprints used within a shard. 32-bit keys are unchanged."""
    return (keys ^ keys >> 32).astype(np.uint32)


def _word_indices_and_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    hashes = mix64(to_short_keys(keys) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    masks = np.zeros_like(hashes)
    for shift in _BIT_FIELDS:
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return ((hashes >> 32) * n_words >> 32).view(np.int64), masks


def build_shard(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a shard's bit array as 64-bit words, sized by entry count for a fixed error rate."""
    words = np.zeros(
        int(levels.sum(dtype=np.int64)) * bits_per_entry // 64 + 1, np.uint64
    )
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_indices_and_masks(keys, level, len(words)))
    return words


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Sharded Bloom filter. Shard `i` is the non-empty slice `words[offsets[i] : offsets[i + 1]]`."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's stored level by probing successive levels until the first miss."""
        shard_ids = get_shard_ids(keys, len(self.offsets) - 1)
        starts = self.offsets[shard_ids]
        sizes = np.diff(self.offsets).view(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_idx, masks = _word_indices_and_masks(
                keys[active_idx], level, sizes[active_idx]
            )
            active_idx = active_idx[
                self.words[starts[active_idx] + word_idx] & masks == masks
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels
