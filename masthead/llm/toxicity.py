"""Score documents for toxicity using a model trained on labelled documents.

The model, described in ``masthead.llm.toxicity_model``, is trained on a bounded sample and then
applied to every window of every text in one scan, without a shuffle.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from masthead.llm.arrays import slice_text_batches
from masthead.llm.columns import WORD_PATTERN
from masthead.llm.signatures import build_shingle_sets
from masthead.llm.tables import (
    sample_rows,
    is_held_out,
    read_table,
    repartition_if_small,
    workspace,
)
from masthead.llm.toxicity_model import NetworkConfig, ToxicityModel
from masthead.operators.frames import union_all
from masthead.scratch import materialize

TOXICITY_THRESHOLD = 0.3

SAMPLE_DOCUMENTS = 2_000
SAMPLE_BYTES = 8_000_000

# A training text is a near-duplicate if most of its bottom-k shingle hashes were already seen.
_SKETCH_SHINGLES = 8
_SKETCH_WORDS = 5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    network: NetworkConfig = NetworkConfig(),
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on a deterministic sample of the labelled documents.

    Near-duplicates are dropped from the sample. Otherwise, every word of a heavily duplicated
    text would appear predictive.

    Args:
        docs: ``doc_id`` and ``text``. Texts without words are skipped.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored; conflicts resolve to 1.
        network: Model dimensions and training schedule.
        sample_documents: Maximum number of sampled documents per class.
        sample_bytes: Maximum bytes of sampled text per class. Texts are never truncated to fit.
    """
    doc_labels = labels.filter(F.isnotnull("toxic")).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
    texts = docs.select("doc_id", "text")
    doc_sizes = texts.filter(F.col("text").rlike(WORD_PATTERN)).groupBy("doc_id")
    doc_sizes = doc_sizes.agg(F.sum(F.octet_length("text")).alias("bytes"))

    with workspace(docs.sparkSession):
        eligible = materialize(
            doc_sizes.join(doc_labels, "doc_id").filter(F.col("bytes") <= sample_bytes)
        )
        toxic_prior = eligible.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
        sampled_docs = union_all(
            sample_rows(
                eligible.filter(F.col("toxic") == label),
                "doc_id",
                sample_documents,
                network.seed,
            )
            for label in (True, False)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"))
        )
        sampled_docs = sampled_docs.withColumn("bytes", cumulative_bytes).filter(
            F.col("bytes") <= sample_bytes
        )
        sample = texts.join(F.broadcast(materialize(sampled_docs)), "doc_id").toArrow()

    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    sample = sample.filter(_near_dedup_mask(sample["text"].combine_chunks()))
    is_toxic = sample["toxic"].to_numpy()
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), is_toxic, toxic_prior, network
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every (``doc_id``, ``text``) row, including duplicates and null ids.

    Returns:
        ``doc_id``; ``score``, from 0 to 1 (0 for null or blank text); and ``worst_word``, the
        zero-based word offset of the highest-scoring window.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            scores, top_offsets = model.score(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "worst_word": top_offsets}
            )

    texts = repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
    return texts.mapInArrow(score_batches, "doc_id long, score double, worst_word long")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Score every document at ``location`` with a model trained without the held-out labels."""
    docs = read_table(spark, location, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_toxicity(docs, read_table(spark, location, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def _near_dedup_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask of texts that contain words and are not near-duplicates of earlier texts."""
    seen_hashes: set[int] = set()
    keep_mask = np.zeros(len(texts), bool)
    batches = slice_text_batches([pa.record_batch({"text": texts})])
    shingle_sets = chain.from_iterable(
        build_shingle_sets(batch["text"], _SKETCH_WORDS) for batch in batches
    )
    for i, shingles in enumerate(shingle_sets):
        sketch = set(shingles[:_SKETCH_SHINGLES].tolist())
        keep_mask[i] = 2 * len(sketch - seen_hashes) >= len(sketch) > 0
        seen_hashes |= sketch
    return keep_mask
