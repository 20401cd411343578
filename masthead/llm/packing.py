"""Pack documents into fixed-length training sequences, splitting as few as possible.

Only documents longer than a sequence are split. The pieces are bin-packed by best-fit decreasing:
longest first, each into the open sequence with the least remaining capacity that still fits it
(Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces are packed in random shards of a fixed size. Each shard follows the length distribution of
the corpus, so the sharding overhead is about one sequence per shard.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead.llm.arrays import sizes_to_offsets, concat_ranges, slice_text_batches
from masthead.llm.tables import read_table, repartition_if_small
from masthead.llm.tokenizing import Encoder, Vocabulary
from masthead.scratch import materialize

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
PIECES_PER_SHARD = 100_000

_ID_TYPE = np.dtype("<u4")


class SequenceCapacityIndex:
    """An index of sequences by remaining capacity, backed by a segment tree.

    Each leaf stores its capacity if some sequence has exactly that much remaining, and otherwise
    0. Each internal node stores the maximum of its subtree, so one descent finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        """Index a sequence by its remaining capacity."""
        self._with_room[remaining].append(sequence_id)
        if len(self._with_room[remaining]) == 1:
            self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        if not self._with_room[remaining]:
            self._set_leaf(remaining, 0)
        return sequence_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + remaining
        while node and tree[node] != value:
            tree[node] = value
            node, value = node // 2, max(value, tree[node ^ 1])


def pack_best_fit(lengths: Sequence[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Pack positive ``lengths`` in the given order, yielding a sequence id and offset for each."""
    index = SequenceCapacityIndex(capacity)
    num_sequences = 0
    for length in lengths:
        sequence_id, remaining = index.take_tightest(length) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        index.add(sequence_id, remaining - length)
        yield sequence_id, capacity - remaining


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it every ``capacity`` tokens.

    Every ``doc_id`` and ``text`` row counts as a document, including duplicates and null ids. Null
    or empty text produces only ``end_id``.

    Returns:
        ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, and
        ``ids`` as little-endian unsigned 32-bit integers.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(_ID_TYPE)
            sizes = np.diff(offsets) + 1
            piece_counts = -(-sizes // capacity)
            row_indices = np.repeat(np.arange(len(sizes)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                sizes[row_indices] - piece_indices * capacity, capacity
            )
            byte_offsets = (sizes_to_offsets(lengths) * _ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(row_indices), buffers
                    ),
                }
            )

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row from ``split_into_pieces``.

    Sequences are filled contiguously from offset 0. Pieces of equal length are packed in
    pseudo-random order so that duplicates of a document do not end up adjacent. Only ``length`` is
    sent to the packing tasks; the other columns are joined back afterwards.
    """
    # Materialize the row ids so that they distinguish duplicates and stay stable across retries.
    indexed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
        )
    )
    num_shards = max(1, math.ceil(indexed_pieces.count() / pieces_per_shard))

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("length", "descending"), ("lot", "ascending")])
        lengths = sorted_shard["length"].to_numpy().tolist()
        if not 0 < lengths[-1] <= lengths[0] <= capacity:
            raise ValueError(f"pieces must be 1 to {capacity} ids long")
        local_ids, offsets = np.array(list(pack_best_fit(lengths, capacity))).T
        sequence_ids = local_ids * num_shards + key[0].as_py()
        return pa.table(
            {"row": sorted_shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    hashed_pieces = indexed_pieces.select(
        "row", "given.length", F.xxhash64("row").alias("lot")
    )
    assignments = (
        hashed_pieces.withColumn("shard", F.pmod("lot", F.lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    return indexed_pieces.join(assignments, "row").select(
        "given.*", "sequence_id", "offset"
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns:
        ``sequence_id``, the unpadded ``ids`` in the format of ``split_into_pieces``, and the
        ordered ``pieces`` (``offset``, ``length``, ``doc_id``, ``piece``) for attention masking.
    """
    placed_pieces = place_pieces(
        split_into_pieces(docs, vocabulary, capacity, end_id), capacity
    )
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    pieces = F.transform("parts", lambda part: part.dropFields("ids"))
    sequences = placed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select("sequence_id", ids.alias("ids"), pieces.alias("pieces"))


def build_packing_manifest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each piece's sequence and offset, with an ``ids_crc32`` checksum replacing its ids."""
    pieces = split_into_pieces(docs, vocabulary)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_corpus_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Build the packing manifest for all documents at ``location`` with the default vocabulary."""
    return build_packing_manifest(
        read_table(spark, location, "documents"), Vocabulary.load()
    )
