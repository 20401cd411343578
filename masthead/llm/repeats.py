"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

A suffix array makes equal strings adjacent, but one for the whole corpus does not fit in a task.
Suffixes are therefore partitioned into buckets so that equal windows land in the same bucket:

1. A window's *anchor* is its minimizer, the short substring with the smallest hash. Consecutive
   windows with the same anchor form a *segment*. Most anchors are unique, which rules out repeats.
2. The remaining segments are extracted from the texts and bucketed by anchor. Identical segments
   are deduplicated before the shuffle, keeping the earliest.
3. Oversized buckets are split repeatedly, using a longer substring around the anchor as the key.
4. A suffix array over each bucket finds the first occurrence of each distinct window.

Hashes are used only for partitioning. Windows are compared byte for byte, so the result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    sizes_to_offsets,
    group_by_bucket,
    flatten_lists,
    prefetch_batches,
    find_run_offsets,
    slice_text_batches,
)
from masthead.llm.columns import null_to_empty
from masthead.llm.suffix_array import build_suffix_array
from masthead.llm.tables import by_bucket, deduplicate_by_id, read_table, workspace
from masthead.operators.frames import union_all
from masthead.operators.skew import join_lookup
from masthead.scratch import materialize

MIN_REPEAT_BYTES = 100

# Number of possible anchor positions in a window. Each bucket split divides it by SPLIT_FACTOR.
ANCHOR_POSITIONS = 64
SPLIT_FACTOR = 8

ANCHORS_PER_TASK = 1_000_000
MAX_BUCKET_SEGMENTS = 1_000

# Small buckets share a suffix array, up to about this many segments.
_SEGMENTS_PER_ARRAY = 100
_WINDOWS_PER_BATCH = 1 << 16
_WORD_BYTES = 8
_MIN_PERIODS = 8

# Sentinels: the hash of an anchor known to be shared, and the ``lead`` of a known repeat.
_KNOWN_SHARED = 0
_KNOWN_REPEAT = -1


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input, may overlap, and never span documents.

    Args:
        docs: ``doc_id`` and ``text``, treated as UTF-8 bytes. Null text is treated as empty. Rows
            with a null id are dropped, and duplicate ids keep their maximum text.
        min_bytes: The minimum repeat length; at least 8.

    Returns:
        One row per document: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start``
        and exclusive ``end``, and the ``kept`` bytes. A span boundary may split a multi-byte
        character, so decode ``kept`` with ``make_valid_utf8``.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"repeats must be at least {_WORD_BYTES} bytes long")
    texts = deduplicate_by_id(docs, "doc_id", "text")
    texts = texts.withColumn("text", null_to_empty("text").cast("binary"))
    n_positions = min(ANCHOR_POSITIONS, min_bytes - _WORD_BYTES + 1)
    with workspace(docs.sparkSession) as persist:
        candidates = materialize(
            _find_candidate_segments(texts, min_bytes, n_positions)
        )
        segment_text = F.substring(
            "text", F.col("start") + 1, F.col("windows") + (min_bytes - 1)
        )
        # A sort-merge join reads each text once; a hash join would copy it for every segment.
        unresolved = candidates.filter(F.col("lead") != _KNOWN_REPEAT).hint("merge")
        segments = texts.join(unresolved, "doc_id").withColumn("text", segment_text)
        # Materialize so the shuffled texts can be freed. Overlapping segments compress well.
        first_occurrences = _find_first_occurrences(
            materialize(segments), min_bytes, n_positions
        )
        spans = persist(
            _compute_removal_spans(
                candidates.drop("lead").unionByName(first_occurrences), min_bytes
            )
        )

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Return repeat statistics and a hash of the remaining bytes per document at ``location``."""
    return remove_repeats(read_table(spark, location, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _iter_anchored_segments(
    text: bytes, min_bytes: int, n_positions: int
) -> Iterator[np.ndarray]:
    """Yield 4-row arrays of segments: anchor hash, start, window count and lead (anchor offset)."""
    position_mask = np.uint64(2 * _WINDOWS_PER_BATCH - 1)
    for chunk_start in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_BATCH):
        chunk = text[chunk_start : chunk_start + _WINDOWS_PER_BATCH + min_bytes - 1]
        hashes = (
            np.ndarray(len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=(1,))
            * GOLDEN_RATIO_64
        )
        for step in _doubling_steps(_WORD_BYTES, min_bytes - n_positions + 1):
            hashes = (
                (hashes ^ (hashes >> np.uint64(32)))[:-step] + hashes[step:]
            ) * GOLDEN_RATIO_64
        # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
        minimizers = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, n_positions):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        offsets = find_run_offsets(minimizers)
        starts = offsets[:-1]
        anchors = (minimizers[offsets[:-1]] & position_mask).view(np.int64)
        keys = hashes[anchors].view(np.int64)
        segments = np.array(
            [keys, starts + chunk_start, offsets[1:] - starts, anchors - starts]
        )
        yield _collapse_periodic_segments(segments, text, min_bytes)


def _collapse_periodic_segments(
    segments: np.ndarray, text: bytes, min_bytes: int
) -> np.ndarray:
    """In text with a short period, collapse all periods after the first into one known repeat.

    A long run of dashes would otherwise produce one segment per byte.
    """
    run_offsets = find_run_offsets(segments[0])
    keep_mask = np.ones(segments.shape[1], bool)
    for run in np.flatnonzero(run_offsets[1:] - run_offsets[:-1] >= _MIN_PERIODS):
        # The segments at both ends of a run may extend beyond the periodic region.
        first = run_offsets[run] + 1
        last = run_offsets[run + 1] - 1
        origin, start = segments[1, first : first + 2]
        region = np.frombuffer(
            text[origin : segments[1, last] + min_bytes - 1], np.uint8
        )
        is_periodic = region[start - origin :] == region[: origin - start]
        end = start + np.argmin(np.append(is_periodic, False)) - min_bytes + 1
        last = np.searchsorted(segments[1], end, "right") - 1
        if last > first + 1:
            segments[:, first + 1] = (
                _KNOWN_SHARED,
                start,
                segments[1, last] - start,
                _KNOWN_REPEAT,
            )
            keep_mask[first + 2 : last] = False
    return segments[:, keep_mask]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, n_positions: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``windows`` and ``lead`` for segments with a shared anchor."""
    corpus_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = math.ceil(2 * corpus_bytes / (n_positions + 1) / ANCHORS_PER_TASK)
    n_buckets = max(n_buckets, texts.sparkSession.sparkContext.defaultParallelism)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys = pa.array([], pa.int64())
        for batch in slice_text_batches(batches):
            chunks, doc_ids = [np.empty((4, 0), np.int64)], [0]
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                chunks += _iter_anchored_segments(text, min_bytes, n_positions)
                doc_ids += [doc_id] * (len(chunks) - len(doc_ids))
            keys, *segment_fields = np.concatenate(chunks, axis=1)

            # Two occurrences prove that an anchor is shared. Mark further ones as shared and
            # spread them across buckets, so that a hot anchor does not cause skew.
            order = np.argsort(keys)
            is_known_shared = pc.is_in(keys, hot_keys).to_numpy(zero_copy_only=False)
            excess_indices = order[2:][keys[order[2:]] == keys[order[:-2]]]
            hot_keys = pc.unique(
                pa.concat_arrays([hot_keys, pa.array(keys[excess_indices])])
            )
            is_known_shared[excess_indices] = True
            yield group_by_bucket(
                np.where(is_known_shared, np.arange(len(keys)) + keys[:1], keys >> 8)
                % n_buckets,
                keys=np.where(is_known_shared, _KNOWN_SHARED, keys),
                doc_id=np.repeat(doc_ids, [chunk.shape[1] for chunk in chunks]),
                **dict(
                    zip(
                        ("start", "windows", "lead"), np.array(segment_fields, np.int32)
                    )
                ),
            )

    def filter_shared_anchors(postings: pa.Table) -> pa.Table:
        keys = flatten_lists(postings["keys"])
        order = np.argsort(keys)
        duplicates = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        is_shared = keys == _KNOWN_SHARED
        is_shared[order[duplicates]] = is_shared[order[duplicates + 1]] = True
        columns = postings.column_names[2:]
        return pa.table(
            {name: flatten_lists(postings[name])[is_shared] for name in columns}
        )

    postings = texts.mapInArrow(
        emit_postings,
        "bucket int, keys array<long>, doc_id array<long>,"
        " start array<int>, windows array<int>, lead array<int>",
    )
    schema = "doc_id long, start int, windows int, lead int"
    return by_bucket(postings, n_buckets).applyInArrow(filter_shared_anchors, schema)


def _find_first_occurrences(
    segments: DataFrame, min_bytes: int, band_width: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``windows`` for each run of first-occurrence windows."""

    def deduplicate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            # Windows within a segment have different anchor offsets, so they are all distinct.
            is_singleton = pc.equal(batch["segments"].value_lengths(), 1)
            singletons = pa.RecordBatch.from_struct_array(
                batch["segments"].filter(is_singleton).flatten()
            )
            yield singletons.drop_columns("text")
            shared_buckets = batch["segments"].filter(pc.invert(is_singleton))
            offsets = find_run_offsets(
                np.cumsum(shared_buckets.value_lengths()) // _SEGMENTS_PER_ARRAY
            )
            for start, stop in zip(offsets, offsets[1:]):
                chunk = pa.RecordBatch.from_struct_array(
                    shared_buckets[start:stop].flatten()
                )
                yield _find_earliest_windows(chunk, min_bytes)

    results = []
    while True:
        distinct_segments = materialize(
            _bucket_segments(segments, min_bytes, band_width)
        )
        bucket_sizes = distinct_segments.groupBy("bucket").count()
        is_oversized = (F.col("count") > MAX_BUCKET_SEGMENTS) & F.lit(band_width > 1)
        oversized_buckets = materialize(
            bucket_sizes.filter(is_oversized).select("bucket")
        )
        buckets = (
            join_lookup(distinct_segments, oversized_buckets, ["bucket"], "left_anti")
            .groupBy("bucket")
            .agg(
                F.collect_list(F.struct("doc_id", "start", "windows", "text")).alias(
                    "segments"
                )
            )
        )
        first_occurrences = buckets.mapInArrow(
            deduplicate_buckets, "doc_id long, start int, windows int"
        )
        results.append(materialize(first_occurrences))
        if oversized_buckets.isEmpty():
            return union_all(results)
        segments = join_lookup(
            distinct_segments, oversized_buckets, ["bucket"], "left_semi"
        )
        band_width = math.ceil(band_width / SPLIT_FACTOR)


def _bucket_segments(segments: DataFrame, min_bytes: int, band_width: int) -> DataFrame:
    """Split segments into parts of at most ``band_width`` windows and deduplicate the parts.

    The anchor offsets of a part's windows fall within one band of ``band_width`` positions. The
    ``bucket`` key hashes the band and the bytes that every window in that band must contain, so
    equal windows share a bucket. Among identical parts, the earliest is kept.
    """
    lead, windows = F.col("lead"), F.col("windows")
    bands = F.sequence(
        F.floor((lead - windows + 1) / band_width), F.floor(lead / band_width)
    )
    last_window = (lead - F.col("band") * band_width).cast("int")
    first_window = F.greatest(last_window - (band_width - 1), F.lit(0))
    n_windows = F.least(last_window + 1, windows) - first_window
    common_bytes = F.substring("text", last_window + 1, min_bytes - band_width + 1)
    parts = segments.withColumn("band", F.explode(bands)).select(
        F.xxhash64("band", common_bytes).alias("bucket"),
        F.substring("text", first_window + 1, n_windows + (min_bytes - 1)).alias(
            "text"
        ),
        n_windows.alias("windows"),
        (lead - first_window).alias("lead"),
        F.struct("doc_id", (F.col("start") + first_window).alias("start")).alias(
            "origin"
        ),
    )
    dedup_keys = ["bucket", "windows", "lead", "text"]
    earliest = parts.groupBy(*dedup_keys).agg(F.min("origin").alias("origin"))
    return earliest.select(*dedup_keys, "origin.*")


def _find_earliest_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the first occurrence of each distinct window in ``segments`` using a suffix array."""
    segments = segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    text = b"".join(segments["text"].to_numpy(zero_copy_only=False))
    lengths = segments["windows"].to_numpy() + (min_bytes - 1)
    offsets = sizes_to_offsets(lengths)

    suffixes = np.array(build_suffix_array(text))
    suffixes = suffixes[
        suffixes + min_bytes <= np.repeat(offsets[1:], lengths)[suffixes]
    ]
    windows = sliding_window_view(np.frombuffer(text, np.uint8), min_bytes)[suffixes]
    equal_runs = find_run_offsets(windows.view(f"S{min_bytes}").ravel())
    earliest = np.sort(np.minimum.reduceat(suffixes, equal_runs[:-1]))

    consecutive_runs = find_run_offsets(earliest - np.arange(len(earliest)))
    starts = earliest[consecutive_runs[:-1]]
    rows = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(rows),
            "start": (
                segments["start"].to_numpy()[rows] + starts - offsets[rows]
            ).astype(np.int32),
            "windows": np.diff(consecutive_runs).astype(np.int32),
        }
    )


def _compute_removal_spans(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Return each document's byte spans to remove, as alternating start and end ``edges``.

    ``runs`` contains both candidate windows and first occurrences. Every first occurrence is also
    a candidate, so a window is removed if it appears in exactly one run.
    """

    def compute_edges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        intervals = np.sort(np.concatenate([starts, ends])).reshape(-1, 2)
        spans = intervals[intervals[:, 0] < intervals[:, 1]] + [0, min_bytes - 1]
        is_edge = np.ones(spans.shape, bool)
        is_edge[1:, 0] = is_edge[:-1, 1] = spans[1:, 0] > spans[:-1, 1]
        return spans[is_edge]

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            split_indices = np.cumsum(batch["start"].value_lengths())[:-1]
            starts = flatten_lists(batch["start"])
            ends = starts + flatten_lists(batch["windows"])
            doc_edges = list(
                map(
                    compute_edges,
                    np.split(starts, split_indices),
                    np.split(ends, split_indices),
                )
            )
            edges = to_list_array(
                np.concatenate(doc_edges), sizes_to_offsets(list(map(len, doc_edges)))
            )
            merged = pa.record_batch({"doc_id": batch["doc_id"], "edges": edges})
            yield merged.filter(pc.greater(edges.value_lengths(), 0))

    runs_by_doc = runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("all")
    )
    run_arrays = runs_by_doc.select("doc_id", "all.start", "all.windows")
    return run_arrays.mapInArrow(merge_runs, "doc_id long, edges array<long>")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        edges = batch["edges"].fill_null([])
        cleaned_texts = []
        for text, doc_edges in zip(batch["text"].to_pylist(), edges.to_pylist()):
            retained_ranges = zip([0, *doc_edges[1::2]], [*doc_edges[::2], len(text)])
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in retained_ranges)
            )
        spans = pa.StructArray.from_arrays(
            [flatten_lists(edges)[::2], flatten_lists(edges)[1::2]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "spans": to_list_array(
                    spans, sizes_to_offsets(edges.value_lengths().to_numpy() // 2)
                ),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )
