"""Find groups of near-duplicate documents with an exact Jaccard self-join on word shingles.

1. Deduplicate documents with identical shingle sets, keeping one original per set.
2. Count shingles across the corpus. Most documents have too many unique shingles to reach the
   threshold with any other document and are pruned. The rest keep only their shared shingles.
3. Index these candidates by token combinations; see ``masthead.llm.signatures``.
4. Verify each candidate against one *anchor*, the most representative set it shares a signature
   with. This resolves a group of a million near duplicates in a million comparisons.
5. Verify sets that share a low-frequency signature pairwise. A bitmap filter first bounds the
   overlap, so tokens are shuffled only for pairs that come close to the threshold.
6. For hot (``crowded``) signatures, the sets that match an anchor form one cluster (``family``),
   and those that do not match it form another. Verify each cluster at once against all smaller
   clusters that share a hot signature with it, in tiles of bounded size.

Only pairs that are already connected or cannot be similar are skipped, so the result matches an
all-pairs comparison. Shingles are compared by their 64-bit hashes. No text is shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    pack_by_bucket,
    flatten_lists,
    concat_ranges,
    prefetch_batches,
    find_run_offsets,
    mix64,
    slice_text_batches,
    unpack,
)
from masthead.llm.columns import total
from masthead.llm.signatures import (
    SimilarityConfig,
    build_bitmaps,
    build_shingle_sets,
    compute_signatures,
)
from masthead.llm.tables import (
    by_bucket,
    has_duplicate_keys,
    deduplicate_by_id,
    read_table,
    workspace,
)
from masthead.operators.graph import connected_components
from masthead.operators.skew import join_in_blocks, join_lookup
from masthead.scratch import materialize

# Approximate number of shingle occurrences per counting task.
POSTINGS_PER_BUCKET = 1_000_000
_POSTINGS_PER_ROW = 256

# To avoid skew, a shingle that would fill 1% of a bucket is counted up front and its occurrences
# are spread across all buckets. Only the most frequent qualify, bounding the table sent to tasks.
HOT_USES = 10_000
MAX_HOT_TOKENS = 250_000
MIN_USES_IN_SLICE = 4

# Maximum number of exact-duplicate ids sent to tasks for exclusion from the count. Any further
# duplicates are counted, which costs time but does not affect the groups.
MAX_KNOWN_COPIES = 1_000_000

# A signature shared by more sets than this is hot, and its pairs are never enumerated.
FEW_SETS = 32

# Approximate limits on the sets and tokens in one side of a tile, whichever is reached first.
TILE_SETS = 512
TILE_TOKENS = 250_000
_TOKENS_PER_PRODUCT = 4096


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents that are connected, directly or transitively, by similar shingle sets.

    Args:
        docs: ``doc_id`` and ``text``. Text that is null or has no words matches nothing.
            Rows with a null id are dropped, and duplicate ids keep only their maximum text.
        similarity: The shingle length and the inclusive similarity threshold.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
        group) and ``original_id`` (the minimum id with an identical shingle set).
    """
    texts = deduplicate_by_id(docs, "doc_id", "text")
    with workspace(docs.sparkSession) as persist_result:
        shingle_stats = materialize(_compute_shingle_stats(texts, similarity))
        doc_stats = shingle_stats.filter(F.isnotnull("doc_id")).select(
            "doc_id", "size", "fingerprint"
        )
        originals = materialize(
            doc_stats.filter(F.col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        duplicates = doc_stats.filter(F.col("size") > 0).join(
            originals, "doc_id", "left_anti"
        )
        shared_tokens = materialize(
            _find_shared_tokens(texts, shingle_stats, duplicates, similarity)
        )
        sets = materialize(_find_candidate_sets(shared_tokens, originals, similarity))
        components = _find_connected_components(materialize(_links(sets, similarity)))

        group_lookup = originals.join(components, "doc_id", "left").select(
            "fingerprint", F.col("doc_id").alias("original_id"), "component_id"
        )
        return persist_result(
            join_lookup(doc_stats, materialize(group_lookup), ["fingerprint"]).select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "original_id", "doc_id").alias(
                    "component_id"
                ),
                F.coalesce("original_id", "doc_id").alias("original_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``.

    For duplicate ids, keep the row with the maximum text, breaking ties on the other columns. Text
    is shuffled only in that case, or when there are too many dropped ids to broadcast.
    """
    with workspace(docs.sparkSession) as persist_result:
        groups = find_near_duplicate_groups(docs, similarity)
        ids_to_drop = persist_result(
            groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
        )
    rows = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("row")
    )
    deduplicated = rows.join(ids_to_drop, "doc_id", "left_anti")
    if has_duplicate_keys(rows, "doc_id"):
        window = Window.partitionBy("doc_id").orderBy(
            F.desc("row.text"), F.md5(F.to_json("row"))
        )
        deduplicated = deduplicated.withColumn(
            "turn", F.row_number().over(window)
        ).filter(F.col("turn") == 1)
    return deduplicated.select("row.*")


def find_near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Group the documents at ``location`` using five-word shingles and a threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, location, "documents"))


def _is_similar(
    overlap: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    similarity: SimilarityConfig,
) -> Column | np.ndarray:
    return 100 * overlap >= similarity.min_percent * (size_sum - overlap)


def _compute_shingle_stats(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a set size and fingerprint row per document, plus per-batch frequent token counts."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("doc_id", "size", "token", "uses")]
        + [("fingerprint", pa.binary())]
    )

    def make_batch(**columns: object) -> pa.RecordBatch:
        nulls = [None] * len(next(iter(columns.values())))
        return pa.record_batch(
            [columns.get(name, nulls) for name in schema.names], schema=schema
        )

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            fingerprints = list(map(xxhash.xxh3_128_digest, sets))
            yield make_batch(
                doc_id=batch["doc_id"],
                size=list(map(len, sets)),
                fingerprint=fingerprints,
            )
            tokens = np.sort(
                np.concatenate(list(dict(zip(fingerprints, sets)).values()))
            )
            shifted = tokens[MIN_USES_IN_SLICE - 1 :]
            frequent, extra_counts = np.unique(
                shifted[shifted == tokens[: len(shifted)]], return_counts=True
            )
            yield make_batch(token=frequent, uses=extra_counts + MIN_USES_IN_SLICE - 1)

    output_schema = "doc_id long, size long, token long, uses long, fingerprint binary"
    return texts.mapInArrow(compute_stats, output_schema)


def _choose_num_buckets(num_postings: int, spark: SparkSession) -> int:
    return max(
        math.ceil(num_postings / POSTINGS_PER_BUCKET),
        spark.sparkContext.defaultParallelism,
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (
        (hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets)
    ) >> np.uint64(32)


def _id_to_bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return _hash_to_bucket(mix64(ids.view(np.uint64)), buckets)


def _find_shared_tokens(
    texts: DataFrame,
    shingle_stats: DataFrame,
    duplicates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find ``tokens`` shared by documents, with document ids (``owners``) and counts (``uses``).

    Duplicated text produces almost one posting per word, so each row packs many postings.
    """
    buckets = _choose_num_buckets(
        shingle_stats.agg(F.sum("size")).first()[0] or 0, texts.sparkSession
    )
    token_counts = shingle_stats.groupBy("token").agg(F.sum("uses").alias("uses"))
    ranked_tokens = token_counts.filter(F.col("uses") >= HOT_USES).orderBy(
        F.desc("uses"), "token"
    )
    hot_table = ranked_tokens.limit(MAX_HOT_TOKENS).toArrow().sort_by("token")
    hot_tokens = hot_table["token"].to_numpy()
    hot_counts = hot_table["uses"].to_numpy()
    known_duplicates = duplicates.select("doc_id").limit(MAX_KNOWN_COPIES).toArrow()
    duplicate_ids = np.sort(known_duplicates["doc_id"].to_numpy())

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            batch = batch.filter(
                ~_isin_sorted(batch["doc_id"].to_numpy(), duplicate_ids)
            )
            if not len(batch):
                continue
            sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            ids = batch["doc_id"].to_numpy()
            # Among identical sets, only the one with the minimum id can be an original.
            min_id_rows = {
                xxhash.xxh3_128_digest(sets[row]): row for row in np.argsort(ids)[::-1]
            }
            rows = list(min_id_rows.values())
            tokens = np.concatenate([sets[row] for row in rows])
            doc_ids = np.repeat(ids[rows], [len(sets[row]) for row in rows])
            bucket_ids = _hash_to_bucket(tokens, buckets)
            is_hot = _isin_sorted(tokens, hot_tokens)
            bucket_ids[is_hot] = _id_to_bucket(doc_ids[is_hot], buckets)
            yield pack_by_bucket(bucket_ids, tokens=tokens, owners=doc_ids)

    def count_shared_tokens(bucket: pa.Table) -> pa.Table:
        tokens = unpack(bucket["tokens"])
        order = np.argsort(tokens)
        tokens = tokens[order]
        starts, stops = (
            np.searchsorted(tokens, hot_tokens, side) for side in ("left", "right")
        )
        is_repeat = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])
        is_shared = is_repeat[1:] | is_repeat[:-1]
        is_shared[concat_ranges(starts, stops - starts)] = True
        tokens, doc_ids = tokens[is_shared], unpack(bucket["owners"])[order[is_shared]]
        run_lengths = np.diff(find_run_offsets(tokens))
        counts = np.repeat(run_lengths, run_lengths)
        is_hot = _isin_sorted(tokens, hot_tokens)
        counts[is_hot] = hot_counts[np.searchsorted(hot_tokens, tokens[is_hot])]
        rows = np.arange(len(tokens)) // _POSTINGS_PER_ROW
        packed = pack_by_bucket(rows, tokens=tokens, owners=doc_ids, uses=counts)
        return pa.table(packed).drop_columns("bucket")

    postings = texts.mapInArrow(
        emit_postings, "bucket int, tokens binary, owners binary"
    )
    output_schema = "tokens binary, owners binary, uses binary"
    return by_bucket(postings, buckets).applyInArrow(count_shared_tokens, output_schema)


def _isin_sorted(tokens: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(tokens), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, tokens), mode="clip")
        == tokens
    )


def _find_candidate_sets(
    shared_tokens: DataFrame, originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the originals that share enough tokens to reach the threshold, with those tokens."""
    num_records = shared_tokens.count() * _POSTINGS_PER_ROW + originals.count()
    buckets = _choose_num_buckets(num_records, shared_tokens.sparkSession)

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            postings = {name: unpack(batch[name]) for name in batch.schema.names}
            yield pack_by_bucket(_id_to_bucket(postings["owners"], buckets), **postings)

    def bucket_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            bucket_ids = _id_to_bucket(batch["doc_id"].to_numpy(), buckets).astype(
                np.int32
            )
            yield pa.record_batch(
                [bucket_ids, *batch.columns], names=["bucket", "doc_id", "size"]
            )

    def build_candidates(postings: pa.Table, sets: pa.Table) -> pa.Table:
        posting_doc_ids = unpack(postings["owners"])
        ids = sets["doc_id"].to_numpy()
        order = np.argsort(posting_doc_ids)
        starts, stops = (
            np.searchsorted(posting_doc_ids, ids, side, order)
            for side in ("left", "right")
        )
        is_candidate = (
            100 * (stops - starts) >= similarity.min_percent * sets["size"].to_numpy()
        )
        starts, lengths = starts[is_candidate], (stops - starts)[is_candidate]
        indices = order[concat_ranges(starts, lengths)]
        offsets = sizes_to_offsets(lengths)
        sets = sets.select(["doc_id", "size"]).filter(is_candidate)
        for name in ("tokens", "uses"):
            sets = sets.append_column(
                name, to_list_array(unpack(postings[name])[indices], offsets)
            )
        return sets

    bucketed_postings = shared_tokens.mapInArrow(
        bucket_postings, "bucket int, tokens binary, owners binary, uses binary"
    )
    sizes = originals.select("doc_id", "size")
    bucketed_docs = sizes.mapInArrow(
        bucket_documents, "bucket int, doc_id long, size long"
    )
    cogrouped = by_bucket(bucketed_postings, buckets).cogroup(
        by_bucket(bucketed_docs, buckets)
    )
    output_schema = "doc_id long, size long, tokens array<long>, uses array<long>"
    return cogrouped.applyInArrow(build_candidates, output_schema)


def _build_signature_index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per set and ``signature``, with a ``leads`` flag and a ``typical`` score.

    The score measures how representative a set is of its group: it is high if the set has many of
    the tokens that most members have, and few others. The group's source text usually scores highest.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            signatures, leading_flags, scores = [], [], []
            sizes = batch["size"].to_pylist()
            for size, tokens, frequencies in zip(sizes, batch["tokens"], batch["uses"]):
                counts = frequencies.values.to_numpy()
                set_signatures, is_leading = compute_signatures(
                    tokens.values.to_numpy(), counts, size, similarity
                )
                signatures.append(set_signatures)
                leading_flags.append(is_leading)
                scores.append(
                    2 * np.count_nonzero(2 * counts >= np.median(counts)) - size
                )
            row_indices = np.repeat(
                np.arange(len(signatures)), list(map(len, signatures))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "typical": np.array(scores, np.int64)[row_indices],
                    "signature": np.concatenate(signatures),
                    "leads": np.concatenate(leading_flags),
                }
            )

    return sets.mapInArrow(
        emit_signatures, "doc_id long, typical long, signature long, leads boolean"
    )


def _links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the similarity graph."""
    index = materialize(_build_signature_index(sets, similarity))
    leader = F.max(F.when(F.col("leads"), F.struct("typical", "doc_id")))
    buckets = index.groupBy("signature").agg(
        leader.alias("leader"), F.count("*").alias("sets")
    )
    buckets = materialize(buckets.filter(F.isnotnull("leader") & (F.col("sets") > 1)))
    matches = materialize(
        join_lookup(index.drop("typical"), buckets, ["signature"], "inner")
    )
    matches = matches.withColumn("crowded", F.col("sets") > FEW_SETS)

    members = materialize(_assign_clusters(matches, sets, similarity))
    anchor_edges = (
        members.filter("family.linked").select("doc_id", "node").toDF("a", "b")
    )
    pairs = _find_candidate_pairs(matches.filter(~F.col("crowded")), members)
    filtered_pairs = materialize(_prefilter_pairs(pairs, members, similarity))
    edges = anchor_edges.union(_verify_pairs(filtered_pairs, members, similarity))

    hot_members = members.filter("crowded")
    load = F.greatest(F.count("*") / TILE_SETS, F.sum("size") / TILE_TOKENS)
    clusters = materialize(hot_members.groupBy("family").agg(load.alias("load")))
    if clusters.isEmpty():
        return edges
    cluster_pairs = materialize(
        _find_cluster_pairs(matches.filter("crowded"), hot_members, clusters)
    )
    if cluster_pairs.isEmpty():
        return edges
    return edges.union(
        _verify_tiles(_build_tiles(cluster_pairs, hot_members, clusters), similarity)
    )


def _assign_clusters(
    matches: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a cluster (``family``) to each set that shares a signature with another.

    ``crowded`` marks sets with at least one hot signature. ``node`` identifies the set in edges:
    its anchor's id if it matches the anchor, otherwise its own id.
    """
    anchor = F.max("leader")["doc_id"].alias("anchor")
    is_hot = F.bool_or("crowded")
    anchors = materialize(
        matches.groupBy("doc_id").agg(anchor, is_hot.alias("crowded"))
    )
    anchor_sets = sets.select(
        F.col("doc_id").alias("anchor"), F.struct("size", "tokens").alias("to")
    )
    anchor_sets = anchor_sets.join(
        anchors.select("anchor").distinct(), "anchor", "left_semi"
    )
    overlap = F.size(F.array_intersect("tokens", "to.tokens")).cast("long")
    is_linked = _is_similar(overlap, F.col("size") + F.col("to.size"), similarity)
    is_linked = (F.col("doc_id") == F.col("anchor")) | is_linked
    cluster = F.struct("anchor", is_linked.alias("linked"))
    node = F.when(F.col("family.linked"), F.col("family.anchor")).otherwise(
        F.col("doc_id")
    )
    return (
        join_lookup(anchors, anchor_sets, ["anchor"], "inner")
        .join(sets, "doc_id")
        .select("doc_id", "size", "tokens", "crowded", cluster.alias("family"))
        .withColumn("node", node)
    )


def _find_candidate_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Find set pairs (``a``, ``b``) that share a signature and are not connected by an anchor."""
    bucket_members = F.sort_array(F.collect_list(F.struct("node", "doc_id", "leads")))
    buckets = matches.join(members.select("doc_id", "node"), "doc_id").groupBy(
        "signature"
    )
    buckets = buckets.agg(bucket_members.alias("present")).select("present")
    multi_node_buckets = buckets.filter(
        F.array_min("present.node") < F.array_max("present.node")
    ).distinct()

    def is_candidate(other: Column) -> Column:
        return (F.col("own.node") < other["node"]) & (
            F.col("own.leads") | other["leads"]
        )

    candidate_ids = F.explode(F.filter("present", is_candidate)["doc_id"])
    exploded = multi_node_buckets.withColumn("own", F.explode("present"))
    return exploded.select(
        F.col("own.doc_id").alias("a"), candidate_ids.alias("b")
    ).distinct()


def _prefilter_pairs(
    pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop pairs whose sizes and bitmaps show that they cannot reach the threshold."""

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in prefetch_batches(batches):
            ids, sizes, tokens = batch.columns
            columns = [ids, sizes, tokens.value_lengths(), build_bitmaps(tokens)]
            yield pa.record_batch(columns, names=["doc_id", "size", "shared", "bitmap"])

    sets = members.select("doc_id", "size", "tokens")
    sketches = sets.mapInArrow(
        build_sketches, "doc_id long, size long, shared int, bitmap array<long>"
    )
    width = F.least(F.size("of_a.bitmap"), F.size("of_b.bitmap"))

    def count_differing_bits(word_index: Column) -> Column:
        def xor_fold(bitmap_col: str, initial: Column) -> Column:
            indices = F.sequence(word_index, F.size(bitmap_col) - 1, width)
            return F.aggregate(
                indices, initial, lambda acc, i: acc.bitwiseXOR(F.get(bitmap_col, i))
            )

        return F.bit_count(
            xor_fold("of_a.bitmap", xor_fold("of_b.bitmap", F.lit(0).cast("long")))
        )

    hamming_distance = total(
        F.transform(F.sequence(F.lit(0), width - 1), count_differing_bits)
    )
    shared_sum = F.col("of_a.shared") + F.col("of_b.shared")
    max_overlap = F.least(
        "of_a.shared", "of_b.shared", (shared_sum - hamming_distance) / 2
    )
    is_candidate = _is_similar(
        max_overlap, F.col("of_a.size") + F.col("of_b.size"), similarity
    )
    return (
        _join_pair_sets(pairs, materialize(sketches))
        .filter(is_candidate)
        .select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = F.size(F.array_intersect("of_a.tokens", "of_b.tokens")).cast("long")
    is_linked = _is_similar(
        overlap, F.col("of_a.size") + F.col("of_b.size"), similarity
    )
    sets = members.select("doc_id", "node", "size", "tokens")
    return (
        _join_pair_sets(pairs, sets)
        .filter(is_linked)
        .select("of_b.node", "of_a.node")
        .toDF("a", "b")
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each pair to its two sets, as the struct columns ``of_a`` and ``of_b``."""
    set_lookup = sets.select("doc_id", F.struct(*sets.drop("doc_id").columns))
    return pairs.join(set_lookup.toDF("a", "of_a"), "a").join(
        set_lookup.toDF("b", "of_b"), "b"
    )


def _find_cluster_pairs(
    matches: DataFrame, members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Find cluster pairs (``small``, ``large``) that may contain an edge not already implied.

    Each cluster includes its ``load``: the number of tile sides it fills, which may be fractional.
    """
    signature_clusters = materialize(
        matches.join(members, "doc_id")
        .groupBy("signature", "family")
        .agg(F.bool_or("leads").alias("leads"), (F.count("*") > 1).alias("several"))
    )
    leading = signature_clusters.filter("leads").select(
        "signature", F.col("family").alias("other")
    )
    is_candidate = (F.col("family") != F.col("other")) | (
        F.col("several") & ~F.col("family.linked")
    )
    pairs = join_in_blocks(
        signature_clusters.drop("leads"), leading, ["signature"]
    ).filter(is_candidate)
    pairs = pairs.select(
        F.sort_array(F.array("family", "other")).alias("pair")
    ).distinct()
    endpoints = materialize(pairs.withColumn("family", F.explode("pair")))
    side = F.struct("load", "family")
    grouped = join_lookup(endpoints, clusters, ["family"]).groupBy("pair")
    return grouped.agg(F.min(side).alias("small"), F.max(side).alias("large")).drop(
        "pair"
    )


def _build_tiles(
    cluster_pairs: DataFrame, members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Pair each block of a cluster (``large_sets``) with each block to compare (``small_sets``).

    All clusters paired with the same larger cluster share blocks, so the tile count scales with
    the number of sets rather than clusters. Within a cluster, each pair of blocks is compared once.
    """

    def assign_block(load_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.ceil(load_col)).alias("block")

    def explode_blocks(side: str, first_block: Column) -> list[Column]:
        block_ids = F.sequence(first_block, F.ceil(f"{side}.load") - 1)
        return [F.col(f"{side}.family"), F.explode(block_ids).alias("block")]

    sets = F.collect_list(F.struct("node", "size", "tokens"))
    block_members = join_lookup(members, clusters, ["family"], "inner").select(
        "*", assign_block("load")
    )
    cluster_pairs = cluster_pairs.withColumn("within", F.col("small") == F.col("large"))
    group_keys = ["large", "within"]
    group_loads = materialize(
        cluster_pairs.groupBy(*group_keys).agg(F.sum("small.load").alias("party_load"))
    )
    small_blocks = (
        join_lookup(cluster_pairs, group_loads, group_keys, "inner")
        .select(*group_keys, "party_load", *explode_blocks("small", F.lit(0)))
        .join(block_members, ["family", "block"])
        .groupBy(*group_keys, assign_block("party_load"))
        .agg(sets.alias("small_sets"))
    )
    large_blocks = block_members.groupBy("family", "block").agg(
        sets.alias("large_sets")
    )
    first_block = F.when(F.col("within"), F.col("block")).otherwise(0)
    tiles = small_blocks.select("small_sets", *explode_blocks("large", first_block))
    return tiles.join(large_blocks, ["family", "block"]).select(
        "small_sets", "large_sets"
    )


def _verify_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small, large in zip(batch["small_sets"], batch["large_sets"]):
                yield _connect_tile(small.values, large.values, similarity)

    # Edges are much smaller than tiles, so buffer them until the task has read its input.
    edges = tiles.mapInArrow(
        lambda batches: prefetch_batches(verify(batches)), "a long, b long"
    )
    return edges.distinct()


def _connect_tile(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return edges from each node to the minimum node of its connected component in the tile."""
    size_sums = left.field("size").to_numpy()[:, None] + right.field("size").to_numpy()
    rows, columns = np.nonzero(
        _is_similar(_compute_intersection_sizes(left, right), size_sums, similarity)
    )
    all_nodes = np.concatenate(
        [side.field("node").to_numpy() for side in (left, right)]
    )
    nodes, node_indices = np.unique(all_nodes, return_inverse=True)
    endpoints = (node_indices[rows], node_indices[len(left) + columns])
    labels = np.arange(len(nodes))
    while (labels[endpoints[0]] != labels[endpoints[1]]).any():
        min_labels = np.minimum(labels[endpoints[0]], labels[endpoints[1]])
        for endpoint in endpoints:
            np.minimum.at(labels, endpoint, min_labels)
        labels = labels[labels]
    return pa.record_batch({"a": nodes, "b": nodes[labels]}).filter(
        nodes != nodes[labels]
    )


def _compute_intersection_sizes(
    left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Compute the intersection size of every left-right set pair using binary matrix products."""
    common_tokens = np.intersect1d(
        flatten_lists(left.field("tokens")), flatten_lists(right.field("tokens"))
    )

    def iter_indicator_matrices(sets: pa.StructArray) -> Iterator[np.ndarray]:
        tokens = flatten_lists(sets.field("tokens"))
        rows = np.repeat(np.arange(len(sets)), sets.field("tokens").value_lengths())
        is_common = _isin_sorted(tokens, common_tokens)
        rows = rows[is_common]
        columns = np.searchsorted(common_tokens, tokens[is_common])
        for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
            width = min(_TOKENS_PER_PRODUCT, len(common_tokens) - start)
            in_chunk = (start <= columns) & (columns < start + width)
            matrix = np.zeros((len(sets), width), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            yield matrix

    products = (
        lhs @ rhs.T
        for lhs, rhs in zip(
            iter_indicator_matrices(left), iter_indicator_matrices(right)
        )
    )
    return sum(products, np.zeros((len(left), len(right))))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    components = materialize(connected_components(edges))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labeled_nodes = join_lookup(components, min_ids, ["component"])
    return labeled_nodes.select(F.col("node").alias("doc_id"), "component_id")
