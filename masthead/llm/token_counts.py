"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

Totals are additive, so the corpus never needs recounting. An insert adds a document's counts, a
delete subtracts them, and a revision does both. A batch's cost scales with the rows it changes.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from masthead.errors import LoadRefused
from masthead.llm.arrays import slice_text_batches
from masthead.llm.columns import null_to_empty
from masthead.llm.tables import repartition_if_small
from masthead.llm.tokenizing import Encoder, Vocabulary
from masthead.operators.frames import empty_dataframe, union_all
from masthead.store import Transaction, TableStore
from masthead.streaming import runner

log = logging.getLogger(__name__)

KEYS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_TOTALS_TABLE = "token_totals"
_TOTALS_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the ``KEYS``, ``n_bytes`` and ``n_tokens`` per row, keeping duplicates.

    ``docs`` must have ``doc_id``, ``text``, ``source`` and ``lang``. Null text counts as empty.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in slice_text_batches(batches):
            counts = pa.array(np.diff(encoder.encode(batch["text"])[1]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    n_bytes = F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    texts = repartition_if_small(
        docs.select("doc_id", "source", "lang", n_bytes, "text")
    )
    doc_counts = texts.mapInArrow(
        count_partition, f"{texts.drop('text').schema.toDDL()}, n_tokens long"
    )
    versioned_counts = doc_counts.withColumn(
        "tokenizer_version", F.lit(vocabulary.version)
    )
    return versioned_counts.select("doc_id", *KEYS, "n_bytes", "n_tokens")


class TokenLedger:
    """Stores token totals and the ids of applied batches under a root directory.

    Updated totals and the batch id are committed atomically, so a batch that is redelivered or
    retried after a crash is applied exactly once. Concurrent writers are supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._store = TableStore(spark, root)

    def totals(self) -> DataFrame:
        """Return the ``MEASURES`` for each ``KEYS`` group with documents, including null keys."""
        return _read_totals(self._store.reopened())

    def commit(
        self,
        batch_id: str,
        *,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Apply a batch of ``count_tokens`` rows. Return False if its id was already applied.

        Args:
            batch_id: The batch's idempotency key. Batches may arrive in any order, provided that
                no document is deleted before it is inserted.
            inserted: The counts of new documents.
            deleted: The previous counts of deleted documents.
            revised: The counts of updated documents, as (before, after). A revision may also
                change a document's source, language or tokenizer version.

        Raises:
            LoadRefused: The batch subtracts more than the current totals. Nothing is committed.
        """
        marker = f"batch {batch_id}"
        deltas = _build_deltas(inserted, deleted, revised)
        is_new = self._store.change_once(
            marker, "applied", lambda txn: _apply_deltas(txn, *deltas)
        )
        log.info("%s %s", marker, "applied" if is_new else "was applied before")
        return is_new

    def follow(
        self,
        name: str,
        *,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Return a writer that applies ``count_tokens`` streams per micro-batch, like ``commit``.

        A stream restarted with the same ``name`` resumes where it stopped. Micro-batches arrive in
        order, so the ledger stores only the latest batch id, however long the stream runs.
        """
        deltas = union_all(_build_deltas(inserted, deleted, revised))
        return runner.commit_batches(deltas, self._store, name, _apply_deltas)


def _build_deltas(
    inserted: DataFrame | None,
    deleted: DataFrame | None,
    revised: tuple[DataFrame, DataFrame] | None,
) -> list[DataFrame]:
    before, after = revised or (None, None)
    signed_counts = (1, inserted), (-1, deleted), (-1, before), (1, after)
    return [
        _apply_sign(counts, sign)
        for sign, counts in signed_counts
        if counts is not None
    ]


def _apply_deltas(txn: Transaction, *deltas: DataFrame) -> None:
    combined = union_all([*deltas, _read_totals(txn.store)])
    totals = combined.groupBy(*KEYS).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    is_all_zero = (F.least(*MEASURES) == 0) & (F.greatest(*MEASURES) == 0)
    staged_path = txn.export(_TOTALS_TABLE, totals.filter(~is_all_zero).write.parquet)
    staged_totals = txn.store.spark.read.schema(_TOTALS_SCHEMA).parquet(staged_path)
    invalid_row = staged_totals.filter(
        (F.least(*MEASURES) < 0) | (F.col("n_docs") == 0)
    ).first()
    if invalid_row:
        raise LoadRefused(f"the batch would leave {invalid_row.asDict()}")


def _apply_sign(counts: DataFrame, sign: int) -> DataFrame:
    df = counts.select(*KEYS, F.lit(1).alias("n_docs"), "n_bytes", "n_tokens")
    return df.withColumns(
        {name: sign * F.zeroifnull(name).cast("long") for name in MEASURES}
    )


def _read_totals(store: TableStore) -> DataFrame:
    if not store.has(_TOTALS_TABLE):
        return empty_dataframe(store.spark, _TOTALS_SCHEMA)
    return store.spark.read.schema(_TOTALS_SCHEMA).parquet(store.folder(_TOTALS_TABLE))
