"""Vectorized helpers for processing Arrow batches within a task."""

import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's working memory is a small multiple of this, or of its longest text.
SLICE_BYTES = 4 << 20
PREFETCH_BYTES = 96 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_WORDS_PER_PASS = 4096
_LONG_WORD_BYTES = 64


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts; text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def prefetch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, prefetching up to ``PREFETCH_BYTES`` from the JVM.

    On some Linux kernels, a worker can hang if it writes a large result while its socket is full
    of unread input. Prefetching lets most tasks read all their input before they write anything.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > PREFETCH_BYTES:
            buffered_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in prefetch_batches(batches):
        for row_slice in iter_row_slices(batch["text"], SLICE_BYTES):
            yield batch[row_slice]


def iter_row_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Iterate over consecutive row slices that each hold about ``target_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = find_run_offsets(
        np.cumsum(sizes, dtype=np.int64) // target_bytes
    ).tolist()
    return map(slice, offsets, offsets[1:])


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into dictionary-encoded words, so later steps run once per distinct word."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = lists.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(lists).to_numpy())
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    if is_empty.any():
        tokens = tokens.filter(pa.array(~is_empty))
        offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
    encoded = tokens.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and each text's offsets into it.

    Words are read in place, eight bytes at a time, which is far cheaper than splitting.
    """
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    joined = b" ".join([b"", *encoded, b" " * 8])
    byte_view = np.frombuffer(joined, np.uint8)
    is_whitespace = (byte_view == _SPACE) | (
        (ord("\t") <= byte_view) & (byte_view <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def read_chunks(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
        excess_bytes = np.maximum(offset + 8 - lengths[word_indices], 0)
        return uint64_view[starts[word_indices] + offset] << (8 * excess_bytes).astype(
            np.uint64
        )

    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64 + read_chunks(slice(None), 0)
    )
    remaining, offset = np.flatnonzero(lengths > 8), 8
    while len(remaining) and offset < _LONG_WORD_BYTES:
        hashes[remaining] = mix64(hashes[remaining] + read_chunks(remaining, offset))
        offset += 8
        remaining = remaining[lengths[remaining] > offset]
    for i in remaining:
        hashes[i] = xxhash.xxh3_64_intdigest(byte_view[starts[i] :][: lengths[i]])
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in encoded])
    )


def hash_char_ngrams(
    words: pa.Array, orders: Sequence[int], prefix_orders: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the character n-grams of each word's lowercased runs of letters.

    Runs are padded with a space on each side, so n-grams can mark prefixes and suffixes.
    For the lengths in ``prefix_orders``, only n-grams that start with the padding are included.

    Returns:
        A flat array of hashes and each word's offsets into it.
    """
    batch_starts = range(0, max(len(words), 1), _WORDS_PER_PASS)
    batches = (words.slice(start, _WORDS_PER_PASS) for start in batch_starts)
    hashes, counts = zip(
        *(_hash_ngrams(batch, orders, prefix_orders) for batch in batches)
    )
    return np.concatenate(hashes), sizes_to_offsets(np.concatenate(counts))


def _hash_ngrams(
    words: pa.Array, orders: Sequence[int], prefix_orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    lowered = pc.utf8_lower(words)
    orders = [*orders, *prefix_orders]
    joined = " " + " ".join(lowered.to_numpy(zero_copy_only=False)) + " " * max(orders)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lookup = np.bincount(code_points) > 0
    lookup[lookup] = [
        unicodedata.category(chr(cp))[0] in "LM" for cp in np.flatnonzero(lookup)
    ]
    is_letter = lookup[code_points]
    code_points = np.where(is_letter, code_points, _SPACE).astype(np.uint64)

    starts = sizes_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    size = starts[-1]
    hashes = np.empty((size, len(orders)), np.uint64)
    is_ngram = np.empty(hashes.shape, bool)
    rolling_hash = np.zeros(size, np.uint64)
    within_run = np.ones(size, bool)
    has_letter = False
    for offset in range(max(orders)):
        rolling_hash = (
            rolling_hash + code_points[offset : offset + size]
        ) * GOLDEN_RATIO_64
        has_letter = has_letter | is_letter[offset : offset + size]
        if offset + 1 in orders:
            column = orders.index(offset + 1)
            hashes[:, column], is_ngram[:, column] = (
                rolling_hash,
                within_run & has_letter,
            )
        if offset:
            within_run &= is_letter[offset : offset + size]
    is_ngram[:, len(orders) - len(prefix_orders) :] &= ~is_letter[:size, None]
    indices = np.flatnonzero(is_ngram)
    return mix64(hashes.ravel()[indices]), np.diff(
        np.searchsorted(indices, starts * len(orders))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of rows, returning 0 for empty ones. ``offsets`` must span all rows."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        reduced[non_empty] = operation.reduceat(
            values, offsets[non_empty], dtype=values.dtype
        )
    return reduced


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def group_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, collecting each column's values into a list in input order.

    Shuffling these rows is much cheaper than shuffling one row per value.
    """
    bucket_ids, order, offsets = _sort_by_bucket(buckets)
    lists = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids, **lists})


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Like ``group_by_bucket``, but pack each list into a binary value that is opaque to Spark."""
    bucket_ids, order, offsets = _sort_by_bucket(buckets)

    def pack(values: np.ndarray) -> pa.Array:
        byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, byte_offsets, pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)

    packed = {name: pack(values) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket_ids, **packed})


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode a binary column from ``pack_by_bucket`` into a flat NumPy array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def _sort_by_bucket(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bucket ids, stable sort indices and bucket offsets in sorted order."""
    downcast = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast, kind="stable")
    offsets = find_run_offsets(downcast[order])
    return buckets[order[offsets[:-1]]].astype(np.int32), order, offsets
