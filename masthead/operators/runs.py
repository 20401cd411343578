"""Find runs of equal values (gaps and islands) in per-key sequences of any length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from masthead.scratch import materialize


def compute_value_runs(
    df: DataFrame, key_col: str, value_col: str, time_col: str, tiebreak_col: str
) -> DataFrame:
    """Collapse each key's consecutive observations of the same non-null value into runs.

    A window partitioned only by key would put a hot key's entire history in one task. Instead,
    rows are range-partitioned into evenly sized blocks and runs are computed within each block.
    One summary row per key and block is then enough to merge runs that cross block boundaries.

    Returns:
        The key, ``run_no`` (starting at 1), the value, ``valid_from``, ``valid_to`` (the start of
        the next run, null for the last) and the number of ``observations``.
    """
    partitioned = df.select(
        key_col, value_col, time_col, tiebreak_col
    ).repartitionByRange(key_col, time_col, tiebreak_col)
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))

    block_window = Window.partitionBy(key_col, "block").orderBy(time_col, tiebreak_col)
    partial_runs = (
        blocks.withColumn(
            "changed", F.col(value_col) != F.lag(value_col).over(block_window)
        )
        .withColumn("changes", F.count_if("changed").over(block_window))
        .groupBy(key_col, "block", "changes", value_col)
        .agg(F.min(time_col).alias("valid_from"), F.count("*").alias("observations"))
    )
    numbered_runs = partial_runs.join(
        _first_run_numbers(partial_runs, key_col, value_col), [key_col, "block"]
    ).select(
        key_col,
        (F.col("first_run_no") + F.col("changes")).cast("int").alias("run_no"),
        value_col,
        "valid_from",
        "observations",
    )

    # Each partial run contributes to its own run and to the previous run's valid_to.
    is_own_run = F.col("runs_back") == 0
    return (
        numbered_runs.withColumn("runs_back", F.explode(F.lit([0, 1])))
        .groupBy(key_col, (F.col("run_no") - F.col("runs_back")).alias("run_no"))
        .agg(
            F.max(F.when(is_own_run, F.col(value_col))).alias(value_col),
            F.min(F.when(is_own_run, F.col("valid_from"))).alias("valid_from"),
            F.min(F.when(~is_own_run, F.col("valid_from"))).alias("valid_to"),
            F.sum(F.when(is_own_run, F.col("observations"))).alias("observations"),
        )
        .filter(F.col("run_no") > 0)
    )


def _first_run_numbers(
    partial_runs: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    block_summaries = partial_runs.groupBy(key_col, "block").agg(
        F.min_by(value_col, "changes").alias("opening"),
        F.max_by(value_col, "changes").alias("closing"),
        F.max("changes").alias("inner_changes"),
    )
    key_window = Window.partitionBy(key_col).orderBy("block")
    continues_run = F.col("opening").eqNullSafe(F.lag("closing").over(key_window))
    run_counts = block_summaries.withColumn(
        "new_runs", F.col("inner_changes") + (~continues_run).cast("int")
    )
    first_run_no = F.sum("new_runs").over(key_window) - F.col("inner_changes")
    return run_counts.select(key_col, "block", first_run_no.alias("first_run_no"))
