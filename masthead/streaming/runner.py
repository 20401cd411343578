"""Helpers to stream an inbox, commit each batch exactly once, and replay a table as a stream."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead import scratch
from masthead.schemas import TABLES
from masthead.sources.files import FileSystem
from masthead.store import Transaction, TableStore

REPLAY_BATCHES = 4

_MIN_ROWS_PER_FILE = 10_000


def read_inbox_stream(store: TableStore, inbox: str, table: str) -> DataFrame:
    """Stream the Parquet files that appear under ``inbox``, using the table's declared schema."""
    reader = store.spark.readStream.schema(TABLES[table].columns)
    return reader.parquet(inbox, recursiveFileLookup=True)


def commit_batches(
    rows: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    after_commit: Callable[[TableStore], None] | None = None,
) -> DataStreamWriter:
    """Run ``process_batch`` in one transaction per micro-batch, then call ``after_commit``.

    Spark redelivers the last batch after a crash. The batch ID is committed with the transaction,
    so an already committed batch is skipped. The checkpoint lives in the store to keep the two in
    sync. A batch that conflicts with another stream or job is retried on top of that commit.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.change_once(
            f"stream {name}", str(batch_id), lambda txn: process_batch(txn, batch)
        )
        if after_commit:
            after_commit(store.reopened())

    checkpoint_dir = f"{store.root}/streams/{name}"
    return rows.writeStream.foreachBatch(commit).option(
        "checkpointLocation", checkpoint_dir
    )


def append_if_nonempty(txn: Transaction, table: str, rows: DataFrame) -> None:
    """Append ``rows`` to a table, skipping the write if the DataFrame is empty."""
    if not rows.isEmpty():
        txn.append(table, rows)


def replay(
    rows: DataFrame,
    arrival_order: Column,
    stream: Callable[[str], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay stored rows through a stream in arrival order, restarting the query halfway.

    Args:
        rows: The rows to replay. None are filtered out or modified.
        arrival_order: An integer column whose range is split into equal-width batches.
        stream: Builds the stream writer for a given inbox path.
        num_batches: The number of micro-batches to split the rows into.
    """
    with scratch.temporary_folder(rows.sparkSession, "replay") as temp_dir:
        fs = FileSystem(rows.sparkSession, temp_dir)
        inbox = f"{temp_dir}/inbox"
        fs.make_folder(inbox)
        batch_dirs = _write_replay_batches(
            rows, arrival_order, num_batches, f"{temp_dir}/waiting"
        )
        pending = list(enumerate(filter(fs.exists, batch_dirs)))
        midpoint = len(pending) // 2
        for batches in (pending[:midpoint], pending[midpoint:]):
            query = stream(inbox).start()
            try:
                for index, batch_dir in batches:
                    fs.move(batch_dir, f"{inbox}/{index}")
                    query.processAllAvailable()
            finally:
                query.stop()


def _write_replay_batches(
    rows: DataFrame, arrival_order: Column, num_batches: int, staging_dir: str
) -> list[str]:
    """Write each batch as enough files to use all cores. Empty batches create no directory."""
    min_arrival, max_arrival, row_count = rows.agg(
        F.min(arrival_order), F.max(arrival_order), F.count("*")
    ).first()
    bucket = F.width_bucket(
        arrival_order,
        F.lit(min_arrival or 0),
        F.lit((max_arrival or 0) + 1),
        num_batches,
    )
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_file = max(row_count // (num_batches * num_cores), _MIN_ROWS_PER_FILE)
    writer = rows.withColumn("delivery", F.least(bucket, F.lit(num_batches))).write
    writer.option("maxRecordsPerFile", rows_per_file).parquet(
        staging_dir, partitionBy="delivery"
    )
    return [
        f"{staging_dir}/delivery={batch_num}" for batch_num in range(1, num_batches + 1)
    ]
