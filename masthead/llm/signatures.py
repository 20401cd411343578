"""Shingle sets and prefix-filter signatures for set similarity joins.

Tokens are ordered by ascending document frequency and divided into frequency classes. Class k is
indexed by combinations of k tokens: single tokens if they are rare enough to be selective, and
pairs or triples otherwise (Wang et al., "Local similarity search for unstructured text", 2016).
Frequent classes are hash-partitioned into groups, and tokens are combined only within a group,
which keeps the number of signatures linear in the set size.

If two sets share no combination from a group, they share at most k - 1 of its tokens, so n tokens
from a group *cover* (guarantee) n - k + 1 mismatches. A set's prefix is extended until it covers
more mismatches than the threshold allows, which ensures that similar sets share a signature.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from masthead.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    flatten_lists,
    hash_words,
    concat_ranges,
    iter_row_slices,
    find_run_offsets,
    mix64,
)

_TOKENS_PER_BITMAP_WORD = 32

# Small enough that the arrays for one batch of text fit in the CPU cache.
_BYTES_PER_BATCH = 256 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and shingle indexing settings.

    Attributes:
        shingle_words: The number of words per shingle.
        min_percent: The minimum Jaccard similarity for two sets to match, from 1 to 100.
        class_limits: The maximum document frequency of each token class. More frequent tokens
            form a final class. The limits affect performance only.
    """

    shingle_words: int = 5
    min_percent: int = 80
    class_limits: tuple[int, ...] = (32, 100_000)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= self.min_percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the threshold is 1 to 100"
            )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    row_slices = iter_row_slices(texts, _BYTES_PER_BATCH)
    return [
        tokens
        for rows in row_slices
        for tokens in _build_shingle_sets_batch(texts[rows], width)
    ]


def _build_shingle_sets_batch(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross into the next one.
    padding = np.zeros(width - 1, np.uint64)
    padded = [
        part
        for start, stop in pairwise(offsets)
        for part in (words[start:stop], padding)
    ]
    hashes = np.concatenate(padded)
    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[step : step + len(rolling_hashes)]
    tokens = mix64(rolling_hashes).view(np.int64)

    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * (width - 1)
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    spans = list(map(slice, starts.tolist(), stops.tolist()))
    for span in spans:
        tokens[span].sort()
    is_first = np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])
    is_first[starts] = True
    return [tokens[span][is_first[span]] for span in spans]


def build_bitmaps(token_sets: pa.ListArray) -> pa.ListArray:
    """Build a bitmap of 64-bit words for each token set, flipping one bit per token.

    The Hamming distance between two bitmaps is a lower bound on the number of tokens in which the
    sets differ (Sandes, Teodoro and Melo, "Bitmap filter", 2020). The number of words is a power
    of two, so a longer bitmap can be XOR-folded to the length of a shorter one.
    """
    tokens = flatten_lists(token_sets)
    sizes = token_sets.value_lengths().to_numpy()
    widths = 1 << np.ceil(
        np.log2(np.maximum(sizes / _TOKENS_PER_BITMAP_WORD, 1))
    ).astype(np.int64)
    offsets = sizes_to_offsets(widths)
    word_indices = np.repeat(offsets[:-1], sizes) + (
        (tokens >> 6) & np.repeat(widths - 1, sizes)
    )
    words = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(words, word_indices, 1 << (tokens & 63))
    return to_list_array(words, offsets)


def compute_signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, size: int, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and a mask of its *lead* signatures, those in its short prefix.

    The smaller of two similar sets tolerates fewer mismatches, so a shorter prefix is sufficient
    for it. The two sets always share one of the smaller set's lead signatures.

    Args:
        tokens: The set's tokens that also occur in other documents.
        doc_freqs: The document frequency of each token.
        size: The size of the full set. Tokens not in ``tokens`` are guaranteed mismatches.
        config: The similarity threshold and frequency classes.
    """
    percent = config.min_percent
    n_unshared = size - len(tokens)
    order = np.lexsort((tokens, doc_freqs))
    tokens = tokens[order].view(np.uint64)
    classes = np.searchsorted(config.class_limits, doc_freqs[order]) + 1

    min_match_size = -(-size * percent // 100)
    min_overlap_with_larger = -(-2 * size * percent // (100 + percent))
    signatures, lead_masks = [], []
    # Both sets must use the same groups, so use the smaller size rounded down to a power of two.
    for level in range(min_match_size.bit_length(), size.bit_length() + 1):
        arities, groups = _assign_token_groups(
            tokens, classes, 1 << (level - 1), config
        )
        hashes, coverage = _hash_prefix_combinations(
            tokens, arities, groups, size - min_match_size - n_unshared
        )
        signatures.append(hashes + np.uint64(level))
        is_own_level = level == size.bit_length()
        lead_masks.append(
            is_own_level & (coverage <= size - min_overlap_with_larger - n_unshared)
        )
    return np.concatenate(signatures).view(np.int64), np.concatenate(lead_masks)


def _assign_token_groups(
    tokens: np.ndarray, classes: np.ndarray, min_size: int, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's arity (the combination size of its group) and group id.

    Each group leaves k - 1 tokens uncovered. Their total must be less than the minimum overlap of
    two similar sets, or no prefix would be long enough. Very small sets therefore fall back to
    single tokens.
    """
    n_frequent_classes = len(config.class_limits)
    class_budget = (-(-min_size * config.min_percent // 100) - 1) // max(
        n_frequent_classes, 1
    )
    group_counts = class_budget // np.maximum(classes - 1, 1)
    arities = np.where(group_counts > 0, classes, 1)
    group_in_class = (tokens >> np.uint64(32)).astype(np.int64) % np.maximum(
        group_counts, 1
    )
    return arities, group_in_class * (n_frequent_classes + 1) + arities


def _hash_prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, groups: np.ndarray, allowed_mismatches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each prefix combination's hash and the mismatches covered before its last token."""
    group_order = np.argsort(groups, kind="stable")
    rank = np.empty_like(group_order)
    rank_in_group = np.empty_like(group_order)
    rank[group_order] = np.arange(len(groups))
    rank_in_group[group_order] = concat_ranges(
        0, np.diff(find_run_offsets(groups[group_order]))
    )

    # Each token that completes a combination covers one more mismatch.
    indices = np.flatnonzero(rank_in_group >= arities - 1)[
        : max(allowed_mismatches + 1, 0)
    ]
    hashes, coverage, remaining = (
        tokens[indices],
        np.arange(len(indices)),
        arities[indices] - 1,
    )
    while remaining.any():
        n_choices = np.where(remaining > 0, rank_in_group[indices], 1)
        indices = group_order[
            concat_ranges(rank[indices] - rank_in_group[indices], n_choices)
        ]
        hashes, coverage, remaining = (
            np.repeat(arr, n_choices) for arr in (hashes, coverage, remaining)
        )
        hashes = np.where(remaining > 0, mix64(hashes) + tokens[indices], hashes)
        remaining = np.maximum(remaining - 1, 0)
    return hashes, coverage
