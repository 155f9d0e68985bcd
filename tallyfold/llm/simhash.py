"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_WORD_WEIGHT = 8
_WINDOWS_PER_BATCH = 2048
_BLOCKS, _BLOCK_VALUES = 4, 2**16


def window_fingerprints(
    word_hashes: np.ndarray, word_lengths: np.ndarray, window_sizes: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return the 64-bit SimHash of every sliding window over `word_hashes`, keyed by window size.

    Words are weighted by length, since short words tend to be common. The weighted bits are prefix-summed once, so a
    window of any size only requires comparing two prefix sums.
    """
    fingerprints = {
        size: np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    }
    words_per_batch = _WINDOWS_PER_BATCH + max(window_sizes) - 1
    sum_dtype = np.int16 if words_per_batch * _MAX_WORD_WEIGHT < 2**15 else np.int32
    for start in range(0, len(word_hashes), _WINDOWS_PER_BATCH):
        bits = (
            np.unpackbits(word_hashes[start : start + words_per_batch].view(np.uint8))
            .view(np.int8)
            .reshape(-1, 64)
        )
        weights = np.minimum(
            word_lengths[start : start + words_per_batch, None], _MAX_WORD_WEIGHT
        ).astype(np.int8)
        prefix_sums = np.zeros((len(bits) + 1, 64), sum_dtype)
        np.cumsum(
            (2 * bits - 1) * weights, axis=0, dtype=sum_dtype, out=prefix_sums[1:]
        )
        for size in window_sizes:
            batch = fingerprints[size][start : start + _WINDOWS_PER_BATCH]
            batch[:] = np.packbits(
                prefix_sums[size : size + len(batch)] > prefix_sums[: len(batch)]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within `radius` differ by at most radius // 4 bits in at least one of their four 16-bit blocks. Each
    block's table indexes a fingerprint under every key within that distance, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self.tables.append(
                (counts > 0, counts, np.cumsum(counts, dtype=np.int32), postings)
            )

    def near(self, probes: np.ndarray) -> set[tuple[int, int]]:
        """Return all (probe index, fingerprint index) pairs within the Hamming radius."""
        pairs = set()
        for block, (occupied, counts, ends, postings) in zip(
            probes.view(np.uint16).reshape(-1, _BLOCKS).T, self.tables
        ):
            probe_idx = np.flatnonzero(occupied.take(block))
            keys = block.take(probe_idx)
            remaining = counts.take(keys)
            ends = ends.take(keys)
            while len(probe_idx):
                candidate_idx = postings.take(ends - remaining)
                is_match = (
                    np.bitwise_count(
                        probes.take(probe_idx) ^ self.fingerprints.take(candidate_idx)
                    )
                    <= self.radius
                )
                pairs.update(
                    zip(probe_idx[is_match].tolist(), candidate_idx[is_match].tolist())
                )
                active = np.flatnonzero(remaining > 1)
                probe_idx = probe_idx.take(active)
                remaining = remaining.take(active) - 1
                ends = ends.take(active)
        return pairs
