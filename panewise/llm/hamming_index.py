"""Find all 64-bit fingerprints within a Hamming radius, using multi-index hashing.

Each fingerprint is split into blocks, and the radius is divided among them so that any match is
within the per-block radius in at least one block (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). Probing those few values per block gives no false negatives.
"""

import numpy as np

from panewise.llm import arrays

_BLOCK_WIDTHS = (12, 13, 13, 13, 13)
_PROBE_BATCH_SIZE = 2**19


class SortedKeyIndex:
    """Sorted 64-bit keys with a bitmap prefilter that rejects most absent keys in one lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._flags = np.zeros(2 ** max(22, len(keys).bit_length() + 2), bool)
        self._flags[keys & (len(self._flags) - 1)] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``queries`` and in the index of every matching pair of keys."""
        candidates = np.flatnonzero(self._flags[queries & (len(self._flags) - 1)])
        start, stop = (
            np.searchsorted(self.keys, queries[candidates], side)
            for side in ("left", "right")
        )
        return np.repeat(candidates, stop - start), arrays.concat_ranges(
            start, stop - start
        )


class HammingIndex:
    """An index of fingerprints partitioned by group id. Queries match only within their group."""

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        keys = _block_keys(fingerprints, groups).ravel()
        order = np.argsort(keys)
        self._keys = SortedKeyIndex(keys[order])
        self._owners = order // len(_BLOCK_WIDTHS)
        block_radii = [
            (radius - block) // len(_BLOCK_WIDTHS)
            for block in range(len(_BLOCK_WIDTHS))
        ]
        flip_masks = [
            np.flatnonzero(
                np.bitwise_count(np.arange(2**width)).astype(int) <= block_radius
            )
            for width, block_radius in zip(_BLOCK_WIDTHS, block_radii)
        ]
        self._flips = np.concatenate(flip_masks)
        self._flips_per_block = list(map(len, flip_masks))

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query position, indexed position) pairs within the radius."""
        keys = _block_keys(fingerprints, groups)
        n_indexed = len(self._fingerprints)
        batch_size = _PROBE_BATCH_SIZE // len(self._flips)
        pairs = [np.zeros(0, np.int64)]
        for start in range(0, len(keys), batch_size):
            blocks = np.repeat(
                keys[start : start + batch_size], self._flips_per_block, axis=1
            )
            probe_idx, key_idx = self._keys.find((blocks ^ self._flips).ravel())
            query_idx = start + probe_idx // len(self._flips)
            match_idx = self._owners[key_idx]
            in_radius = (
                hamming_distance(fingerprints[query_idx], self._fingerprints[match_idx])
                <= self._radius
            )
            pairs.append(
                np.unique(query_idx[in_radius] * n_indexed + match_idx[in_radius])
            )
        return np.divmod(np.concatenate(pairs), max(n_indexed, 1))


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits in each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)


def _block_keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Build a key per fingerprint and block from the group id, block index and block bits."""
    widths = np.array(_BLOCK_WIDTHS)
    values = fingerprints[:, None] >> arrays.sizes_to_offsets(widths)[:-1] & (
        2**widths - 1
    )
    return (
        groups[:, None] * len(widths) + np.arange(len(widths))
    ) << widths.max() | values
