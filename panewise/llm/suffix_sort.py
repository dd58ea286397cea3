"""Build suffix arrays by bucket-pointer refinement, and partition suffixes by anchor (minimizer)."""

import numpy as np

from panewise.llm import arrays

# The q-gram size for the initial buckets: the number of bytes packed into one 64-bit integer.
GRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 2**15
_WINDOWS_PER_CHUNK = 2**15


def sort_suffixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all suffixes, sorted by at least their first ``depth`` bytes.

    ``grams`` is the output of ``arrays.pack_byte_grams`` for the text. Suffixes start in one bucket
    per q-gram, each with a pointer to its bucket. A bucket whose suffixes agree up to some offset is
    refined by sorting on the pointers of the suffixes that start at that offset (Schürmann and
    Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction", 2007). Pointers are updated
    after each batch of buckets, so all later batches and levels sort on the refined pointers.
    """
    order = np.argsort(grams)
    pointers = np.zeros(len(grams) + 1, np.int64)

    def split_buckets(indices: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers and return the indices into ``order`` that are still tied."""
        starts = arrays.find_run_starts(sorted_keys)
        sizes = np.diff(starts, append=len(indices))
        pointers[order[indices]] = np.repeat(indices[starts] + 1, sizes)
        return indices[np.repeat(sizes > 1, sizes)]

    def refine_buckets(indices: np.ndarray, offset: int) -> np.ndarray:
        suffixes = order[indices]
        keys = pointers[suffixes] << 32 | pointers.take(suffixes + offset, mode="clip")
        key_order = np.argsort(keys, kind="stable")
        order[indices] = suffixes[key_order]
        return split_buckets(indices, keys[key_order])

    tied, offset = split_buckets(np.arange(len(grams)), grams[order]), GRAM_BYTES
    while offset < depth and len(tied):
        boundaries = np.append(arrays.find_run_starts(pointers[order[tied]]), len(tied))
        batches = arrays.bounded_slices(np.diff(boundaries), _SUFFIX_BATCH_SIZE)
        tied = np.concatenate(
            [
                refine_buckets(tied[boundaries[b.start] : boundaries[b.stop]], offset)
                for b in batches
            ]
        )
        offset *= 2
    return order


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Filter the ascending ``starts`` to the first occurrence of each distinct ``length``-byte window."""
    if not len(starts):
        return starts
    grams = arrays.pack_byte_grams(data)
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    order = sort_suffixes(grams, length)
    order = order[is_start[order]]
    duplicate_idx = np.arange(1, len(order))
    for offset in [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]:
        matches_previous = (
            grams[order[duplicate_idx] + offset]
            == grams[order[duplicate_idx - 1] + offset]
        )
        duplicate_idx = duplicate_idx[matches_previous]
    return np.sort(
        np.minimum.reduceat(order, np.delete(np.arange(len(order)), duplicate_idx))
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group all windows of ``length`` bytes into runs of consecutive windows that share an anchor.

    A window's anchor is its minimizer, the substring of ``anchor_bytes`` with the smallest hash, so
    equal windows have equal anchors regardless of position. For each run, returns the text index,
    the start and exclusive stop of its window positions (relative to that text) and the anchor hash.
    """
    n_windows = len(data) - length + 1
    n_candidates = length - anchor_bytes + 1
    position_mask = np.uint64(2 ** (_WINDOWS_PER_CHUNK + length).bit_length() - 1)
    runs = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1],
            anchor_bytes,
        )
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, n_candidates - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        starts = arrays.find_run_starts(rolling_min)
        positions = (rolling_min[starts] & position_mask).astype(np.int64)
        runs.append(
            [
                chunk_start + starts,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            ]
        )
    runs = np.concatenate(runs, axis=1)
    starts, positions, anchor_hashes = runs[:, arrays.find_run_starts(runs[1])]
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    stops = np.minimum(
        np.append(starts, n_windows)[1:], offsets[text_idx + 1] - length + 1
    )
    starts, stops = np.maximum(starts - offsets[text_idx], 0), stops - offsets[text_idx]
    return tuple(
        column[starts < stops] for column in (text_idx, starts, stops, anchor_hashes)
    )


def _hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every full n-gram of ``size`` bytes, using prefix doubling."""
    hashes = arrays.splitmix64(arrays.pack_byte_grams(data)[: 1 - GRAM_BYTES])
    width = GRAM_BYTES
    while step := min(width, size - width):
        multiplier = arrays.splitmix64(np.array([width], np.uint64)) | 1
        hashes = hashes[:-step] * multiplier + hashes[step:]
        width = width + step
    return hashes
