"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written to the session's shared work folder and read again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.llm import mixing, near_duplicates, packing, queries, repeated_passages, toxicity
from plenaria.llm.batches import saved
from plenaria.session import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_field(spark, docs, sf_dir))
    return scored.where("score < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that an earlier document has too out of the texts."""
    rest = repeated_passages.remove_repeated_passages(docs).drop("removed")
    return rest.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the language shares are met; none is dropped."""
    labels = queries.labelled_languages(spark, sf_dir)
    return mixing.mixed_documents(docs, labels, "lang", queries.LANGUAGE_WEIGHTS, least=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and place their pieces in sequences of 2048 token ids."""
    return packing.pack(queries.word_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("language mixture", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
