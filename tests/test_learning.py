"""Evaluate the models against held-out labels."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from masthead import TableStore
from masthead.learning import claim_trust, publishers, title_links
from masthead.sqlspec import expand_sql
from tests.support import collect_rows, session_settings, collect_sql_rows

DRY_RUNS = [
    title_links.learn_catalog_title_links,
    claim_trust.learn_claim_trust,
    publishers.learn_missing_publishers,
]


def test_title_links_outperform_exact_match_baseline(spark, sample):
    held_out = collect_sql_rows(
        """
        SELECT journal_id, issn, (SELECT min(issn_l) FROM journals WHERE lower(title) = lower(name))
        FROM (SELECT *, display_name AS name FROM db_catalog)
        WHERE merge_into_id IS NULL AND name IS NOT NULL AND journal_id % 5 = 0
            AND issn IN (SELECT issn_l FROM journals WHERE title IS NOT NULL)
        """,
        sample,
    )
    links_df = title_links.learn_catalog_title_links(spark, sample)
    predictions = dict(collect_rows(links_df, "journal_id", "predicted_issn_l"))
    error_count = sum(
        predictions[journal_id] != label for journal_id, label, _ in held_out
    )
    assert len(held_out) >= 100
    assert error_count <= 0.5 * sum(
        baseline != label for _, label, baseline in held_out
    )


def test_claim_trust_meets_auc_threshold(spark, sample):
    registry_map = dict(
        collect_sql_rows(
            expand_sql("FROM {{newest_feed}} WHERE issn_l NOTNULL"), sample
        )
    )
    positive_scores, negative_scores = [], []
    for journal_id, issn, claimed_issn_l, score in collect_rows(
        claim_trust.learn_claim_trust(spark, sample)
    ):
        if issn in registry_map:
            assert journal_id % 5 == 0
            (
                positive_scores
                if registry_map[issn] == claimed_issn_l
                else negative_scores
            ).append(score)
    negative_scores.sort()
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    assert min(len(positive_scores), len(negative_scores)) >= 20
    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.8


def test_publisher_model_outperforms_majority_class_baseline(spark, sample):
    labels = dict(
        collect_sql_rows(
            "SELECT issn_l, publisher FROM journals WHERE publisher <> ''", sample
        )
    )
    predictions = collect_rows(publishers.learn_missing_publishers(spark, sample))
    held_out = [
        (labels[issn_l], prediction)
        for issn_l, prediction, _ in predictions
        if issn_l in labels
    ]
    majority_count = max(Counter(label for label, _ in held_out).values())
    assert len(held_out) >= 100
    assert sum(
        label == prediction for label, prediction in held_out
    ) >= majority_count + 0.3 * len(held_out)


def test_title_links_match_common_title_variants(spark, tables):
    title_transforms = [
        str.upper,
        "The {} (Online)".format,
        lambda title: " ".join(
            f"{word[:5]}." for word in title.split() if len(word) > 3
        ),
        lambda title: title.replace("Études", "E\u0301tudes"),
        lambda title: title.replace("Journal", "Jornal"),
    ]
    titles = {
        journal_id: f"Journal of {journal_id:05d}ology Études"
        for journal_id in range(100)
    }
    location = tables(
        journals=[
            (f"L{journal_id}", None, title) for journal_id, title in titles.items()
        ],
        db_catalog=[
            (
                journal_id,
                f"L{journal_id}",
                None,
                None,
                title_transforms[journal_id // 20](title),
            )
            for journal_id, title in titles.items()
        ],
    )
    links_df = title_links.learn_catalog_title_links(spark, location)
    expected = {journal_id: f"L{journal_id}" for journal_id in range(0, 100, 5)}
    assert dict(collect_rows(links_df, "journal_id", "predicted_issn_l")) == expected


def test_publisher_doi_prefix_outweighs_shared_platform_prefix(spark, tables):
    publisher_by_journal = {
        "L2": "Big",
        "L3": "Big",
        "L4": "Small",
        "L5": "Tiny",
        "L6": None,
        "L7": "",
    }
    prefixes = {"L2": "bp", "L3": "b", "L4": "sp", "L5": "p", "L6": "spp", "L7": "n"}
    location = tables(
        journals=[
            (issn_l, None, None, publisher)
            for issn_l, publisher in publisher_by_journal.items()
        ],
        doi_issns=[
            (f"10.{p}/x", None, issn_l) for issn_l in prefixes for p in prefixes[issn_l]
        ],
    )
    predictions_df = publishers.learn_missing_publishers(spark, location)
    assert collect_rows(predictions_df, "issn_l", "predicted_publisher") == [
        ("L6", "Small"),
        ("L7", "Big"),
    ]


def test_held_out_labels_do_not_leak_into_predictions(spark, sample):
    masked_store = TableStore.for_trial(spark, sample)
    catalog_df = masked_store.read("db_catalog")
    journals_df = masked_store.read("journals")
    masked_issn = F.when(F.col("journal_id") % 5 == 0, "hidden").otherwise(
        F.col("issn")
    )
    masked_publisher = F.when(F.col("issn_l").rlike("[01]$"), "hidden").otherwise(
        F.col("publisher")
    )
    masked_store.publish(
        "db_catalog",
        catalog_df.withColumns({"issn": masked_issn, "issns": F.lit("[]")}),
    )
    masked_store.publish(
        "journals", journals_df.withColumn("publisher", masked_publisher)
    )
    for dry_run in (
        title_links.learn_catalog_title_links,
        publishers.learn_missing_publishers,
    ):
        assert collect_rows(dry_run(spark, masked_store.root)) == collect_rows(
            dry_run(spark, sample)
        )


@pytest.mark.parametrize("trial", DRY_RUNS)
def test_predictions_do_not_depend_on_partitioning(spark, sample, trial):
    expected = collect_rows(trial(spark, sample))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_conf):
        assert collect_rows(trial(spark, sample)) == expected


@pytest.mark.parametrize("trial", DRY_RUNS)
def test_models_handle_small_or_empty_training_sets(spark, awkward, empty, trial):
    scores = [row[-1] for row in collect_rows(trial(spark, awkward))]
    assert scores
    assert all(0 <= score <= 1 for score in scores)
    assert trial(spark, empty).isEmpty()


def test_targets_without_candidates_get_null_prediction(spark, tables):
    location = tables(
        db_catalog=[(5, None, None, None, "Unheard of")],
        journals=[("L0", None, "Tides")],
        doi_issns=[("10.1/a", None, "L0")],
    )
    assert collect_rows(title_links.learn_catalog_title_links(spark, location)) == [
        (5, None, 0.0)
    ]
    assert collect_rows(publishers.learn_missing_publishers(spark, location)) == [
        ("L0", None, 0.0)
    ]
