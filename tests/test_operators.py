"""Tests for the generic operators, compared with brute-force results on generated data."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from masthead import LoadRefused
from masthead.operators import cooccurrence, graph, guards, merge, similarity, skew
from masthead.operators.grouping import top_row_per_key, collect_sorted
from masthead.operators.runs import compute_value_runs
from masthead.operators.skew import join_lookup
from tests.support import make_dataframe, collect_rows, session_settings

KEY_VALUE_SCHEMA = "key string, value string"
keyed_tables = st.dictionaries(
    st.sampled_from(["", *"abcde"]), st.sampled_from([None, "", "x"])
)


def as_dict(df):
    result = dict(collect_rows(df, "key", "value"))
    assert len(result) == df.count()
    return result


@given(keyed_tables, keyed_tables)
@example({"a": "x", "b": "x"}, {"a": None, "c": ""})
def test_merges_match_dict_update_semantics(spark, stored, incoming):
    target = make_dataframe(spark, KEY_VALUE_SCHEMA, stored.items())
    source = make_dataframe(spark, KEY_VALUE_SCHEMA, incoming.items())
    updated = stored | incoming
    assert as_dict(merge.upsert(target, source, ["key"])) == updated
    assert as_dict(merge.upsert_columns(target, source, ["key"])) == updated
    assert as_dict(merge.insert_if_absent(target, source, ["key"])) == incoming | stored
    assert as_dict(merge.update_matched(target, source, ["key"])) == {
        k: updated[k] for k in stored
    }


def test_upsert_columns_preserves_other_columns(spark):
    target = make_dataframe(
        spark, f"{KEY_VALUE_SCHEMA}, other string", [("a", "1", "p"), ("b", "1", "q")]
    )
    source = make_dataframe(spark, KEY_VALUE_SCHEMA, [("b", None), ("c", "2")])
    assert collect_rows(
        merge.upsert_columns(target, source, ["key"], action="action")
    ) == [
        ("a", "1", "p", "kept"),
        ("b", None, "q", "updated"),
        ("c", "2", None, "inserted"),
    ]


def test_delete_where_keeps_rows_with_null_condition(spark):
    target = make_dataframe(
        spark, KEY_VALUE_SCHEMA, [("a", "x"), ("b", "y"), ("c", None)]
    )
    assert as_dict(merge.delete_where(target, F.col("value") == "x")) == {
        "b": "y",
        "c": None,
    }


def test_require_min_count_is_inclusive():
    guards.require_min_count(3, 3, "rows")
    with pytest.raises(LoadRefused, match="2 rows, but the floor is 3"):
        guards.require_min_count(2, 3, "rows")


@pytest.mark.parametrize("rows", [[("a", "x"), ("a", "x")], [(None, "x")]])
def test_require_unique_key_rejects_null_and_duplicate_keys(spark, rows):
    guards.require_unique_key(
        make_dataframe(spark, KEY_VALUE_SCHEMA, [("a", "x"), ("", "x")]), ["key"]
    )
    with pytest.raises(LoadRefused):
        guards.require_unique_key(
            make_dataframe(spark, KEY_VALUE_SCHEMA, rows), ["key"]
        )


def test_collect_sorted_keeps_duplicates_and_sorts_nulls_last(spark):
    df = make_dataframe(
        spark, KEY_VALUE_SCHEMA, [("k", value) for value in ("b", None, "a", "b", None)]
    )
    result_df = df.groupBy("key").agg(collect_sorted("value"))
    assert collect_rows(result_df) == [("k", ["a", "b", "b", None, None])]


def test_top_row_per_key_takes_all_columns_from_same_row(spark):
    df = make_dataframe(
        spark,
        f"{KEY_VALUE_SCHEMA}, rank int",
        [("k", "z", None), ("k", None, 2), ("k", "y", 1)],
    )
    assert collect_rows(top_row_per_key(df, ["key"], ["rank"])) == [("k", None, 2)]


def skewed_rows(spark):
    """Build a DataFrame where a third of the rows share one key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(60_000, numPartitions=64).select(key.alias("key"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    assert collect_rows(join_lookup(df, lookup_df, ["key"], how)) == collect_rows(
        df.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, no_broadcast):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            skewed_rows(spark), spark.range(4000).toDF("key"), ["key"]
        )
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(sizes) < sum(sizes) / 4


def test_resolve_link_chains_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    links = {node: rng.choice([None, *[rng.randrange(320)] * 9]) for node in range(300)}
    links |= {node: node + 1 for node in range(1000, 1200)} | {1200: None}
    links |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2002}

    def resolve_chain(start):
        node, visited = start, set()
        while links.get(node) is not None:
            if node in visited:
                return (start, "cycle", None, None, None)
            visited.add(node)
            node = links[node]
        if node in links:
            return (start, "ended", node, len(visited), f"n{node}")
        return (start, "dangling", node, len(visited), None)

    rows = [(node, next_node, f"n{node}") for node, next_node in links.items()]
    resolved_df = graph.resolve_link_chains(
        make_dataframe(spark, "node int, next int, label string", rows)
    )
    assert collect_rows(resolved_df) == sorted(map(resolve_chain, links), key=repr)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_connected_components_match_naive_union_find(spark, broadcast_limit):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(220)]
    edges += [(node, node + 1) for node in range(1000, 1100)]
    edges += [(2000, node) for node in range(2001, 2100)] + [(3000, None), (3001, 3001)]
    groups = {node: {node} for edge in edges for node in edge if node is not None}
    for a, b in edges:
        merged = groups[a] | groups.get(b, set())
        groups.update(dict.fromkeys(merged, merged))

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        components_df = graph.connected_components(
            make_dataframe(spark, "a int, b int", edges)
        )
        actual = (
            components_df.groupBy("component").agg(F.collect_list("node")).collect()
        )
    expected = {tuple(sorted(group)) for group in groups.values()}
    assert sorted(tuple(sorted(nodes)) for _, nodes in actual) == sorted(expected)


def test_value_runs_are_merged_across_blocks(spark):
    rng = random.Random(5)
    values = {
        "hot": "".join(rng.choice("ab") * rng.randint(1, 30) for _ in range(40)),
        "steady": "a" * 400,
        "restless": "ab" * 100,
        "single": "a",
    }
    rows = [
        (key, value, n // 3, n) for key in values for n, value in enumerate(values[key])
    ]
    expected = []
    for key, sequence in values.items():
        start = 0
        for run_no, (value, run) in enumerate(itertools.groupby(sequence), start=1):
            end = start + len(list(run))
            valid_to = end // 3 if end < len(sequence) else None
            expected.append((key, run_no, value, start // 3, valid_to, end - start))
            start = end

    rng.shuffle(rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        observations_df = make_dataframe(
            spark, f"{KEY_VALUE_SCHEMA}, time int, serial int", rows
        )
        runs_df = compute_value_runs(observations_df, "key", "value", "time", "serial")
    assert collect_rows(runs_df) == sorted(expected, key=repr)


def random_memberships(rng, num_members):
    """Generate (group, member) pairs: many small groups and three with half the members each."""
    sizes = [num_members // 2] * 3 + [rng.randint(0, 3) for _ in range(400)]
    return [
        (g, m)
        for g, size in enumerate(sizes)
        for m in rng.sample(range(num_members), size)
    ]


def test_top_partners_are_exact_with_large_groups(spark):
    rng = random.Random(6)
    items = random_memberships(rng, 150)
    partners = random_memberships(rng, 100)
    pair_counts = defaultdict(Counter)
    for (group, item), (other_group, partner) in itertools.product(items, partners):
        if group == other_group:
            pair_counts[item][partner] += 1
    expected = [
        (item, *max(counts.items(), key=lambda kv: kv[::-1]))
        for item, counts in pair_counts.items()
    ]

    result_df = cooccurrence.find_top_partners(
        make_dataframe(spark, "group int, item int", items),
        make_dataframe(spark, "group int, partner int", partners),
    )
    assert collect_rows(result_df) == sorted(expected, key=repr)


def test_shared_group_counts_are_exact_when_groups_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 7)
    memberships = random_memberships(random.Random(7), 80)
    groups = defaultdict(set)
    for group, item in memberships:
        groups[item].add(group)
    expected = [
        (a, b, len(groups[a] & groups[b]), len(groups[a]), len(groups[b]))
        for a, b in itertools.combinations(sorted(groups), 2)
        if groups[a] & groups[b]
    ]
    result_df = cooccurrence.count_shared_groups(
        make_dataframe(spark, "group int, item int", memberships * 2)
    )
    assert collect_rows(result_df) == sorted(expected, key=repr)


@pytest.fixture
def joined_rows_per_task(spark, monkeypatch):
    """Return a list that records the output row count of each task in a many-to-many join."""
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    sizes = []

    def join_and_record_sizes(*args):
        joined_df = skew.join_in_blocks(*args)
        sizes.extend(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(cooccurrence, "join_in_blocks", join_and_record_sizes)
    return sizes


def test_count_shared_groups_spreads_skewed_group_across_tasks(
    spark, joined_rows_per_task
):
    pairs_df = cooccurrence.count_shared_groups(
        spark.range(3000).selectExpr("0 AS group", "id AS item")
    )
    counts_df = pairs_df.groupBy("shared", "groups_a", "groups_b").count()
    assert collect_rows(counts_df) == [(1, 1, 1, 4_498_500)]
    assert max(joined_rows_per_task) < sum(joined_rows_per_task) / 4


def test_find_top_partners_spreads_skewed_groups_across_tasks(
    spark, joined_rows_per_task
):
    def make_bitmask_memberships(masks):
        return [(bit, mask) for mask in masks for bit in range(14) if mask >> bit & 1]

    rng = random.Random(10)
    items, partners = (rng.sample(range(1, 2**14), size) for size in (2500, 400))
    result_df = cooccurrence.find_top_partners(
        make_dataframe(spark, "group int, item int", make_bitmask_memberships(items)),
        make_dataframe(
            spark, "group int, partner int", make_bitmask_memberships(partners)
        ),
    )
    expected = [
        (item, *max(((item & p).bit_count(), p) for p in partners)[::-1])
        for item in items
    ]
    assert collect_rows(result_df) == sorted(expected, key=repr)
    assert max(joined_rows_per_task) < sum(joined_rows_per_task) / 4


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abc", k=rng.randint(2, 7))) for _ in range(200)]
    texts_df = make_dataframe(
        spark, "text string", [(f"the quarterly journal of {word}",) for word in words]
    )

    def find_pairs(split_threshold):
        monkeypatch.setattr(similarity, "CROWDED_BUCKET", split_threshold)
        return collect_rows(similarity.find_similar_pairs(texts_df, "text", 4, 0.8))

    unsplit_pairs = find_pairs(len(words))
    assert len(unsplit_pairs) > 100
    assert find_pairs(1) == unsplit_pairs
