"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the document columns. See ``masthead.llm`` for how each
operator handles nulls, empty text and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from masthead import build_session, scratch
from masthead.llm import mixing, near_duplicates, packing, pii, quality
from masthead.llm.tables import read_table, workspace
from masthead.llm.tokenizing import Vocabulary


def filter_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or fail the language check."""
    return quality.drop_low_quality(docs_df)


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Drop rows with null ids."""
    return near_duplicates.drop_near_duplicates(docs_df)


def redact_personal_data(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return pii.redact_personal_data(docs_df).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, using round-robin source weights of 5, 2 and 1."""
    return mixing.apply_mix(
        docs_df, mixing.plan_mix(docs_df, mixing.weight_round_robin())
    )


def pack(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token chunks into sequences."""
    packed_df = packing.place_pieces(
        packing.split_into_pieces(docs_df, Vocabulary.load())
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result as Parquet."""
    docs_df, (*cleaning_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with workspace(spark) as persist_result:
        for _, stage in cleaning_stages:
            docs_df = scratch.materialize(stage(spark, docs_df, sf_dir))
        return persist_result(final_stage(spark, docs_df, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
