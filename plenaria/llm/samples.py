"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import saved


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents, as ``text`` and ``label``.

    The rows are chosen by a hash of their id, so the choice does not depend on
    partitioning.  Their number bounds what is broadcast; the documents are
    never shuffled.  Rows with a null id or label are left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label).alias("label")).dropna()
    known = known.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(texts.join(F.broadcast(known), "_id").select("text", "label"), "labelled")
