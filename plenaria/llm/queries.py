"""One job per corpus operator over a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.llm import (
    common_lines,
    fingerprints,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    page_text,
    repeated_passages,
    token_files,
    toxicity,
    url_filter,
)
from plenaria.llm.tokens import read_vocabulary
from plenaria.session import fresh_dir, read_table


SEQUENCE_LENGTH = 2048

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# Target share of each language in the mixture.
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.16, "es": 0.16, "fr": 0.16}


def _vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def word_pieces(docs: DataFrame) -> DataFrame:
    """Token pieces of all texts for sequences, with the checksum of their ids."""
    pieces = packing.token_pieces(docs, _vocabulary("word_bpe_49k.json"), end_id=0, capacity=SEQUENCE_LENGTH)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 2048 ids."""
    return packing.pack(word_pieces(read_table(spark, tables, "documents")), SEQUENCE_LENGTH)


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token-id files and return what reading them back gives per document."""
    path = fresh_dir(spark, "token-files")
    vocabulary = _vocabulary("byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, tables, "documents"), path, vocabulary, end_id=2)
    return token_files.id_checksums(token_files.read_token_files(spark, path))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"), width=3, percent=85)


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edited_fingerprints(read_table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document has too."""
    return repeated_passages.remove_repeated_passages(read_table(spark, tables, "documents"))


def documents_without_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that ten documents or more have, as a checksum of the rest."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    rest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return common_lines.remove_common_lines(docs).select("doc_id", "n_lines", "n_dropped", rest)


def _held_out() -> Column:
    """A fifth of all documents, by their id, never serves to learn from labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_field(spark: SparkSession, docs: DataFrame, tables: str) -> toxicity.Field:
    """The model of toxic spans, learned from the labelled documents that are not held out."""
    return toxicity.fit_field(docs, read_table(spark, tables, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and spans of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_field(spark, docs, tables))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", predicted, "toxic_spans")


def labelled_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of the documents that annotators have seen."""
    seen = read_table(spark, tables, "labels").select("doc_id")
    return read_table(spark, tables, "documents").select("doc_id", "lang").join(seen, "doc_id", "left_semi")


def language_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document should be used to reach the target language shares."""
    docs = read_table(spark, tables, "documents")
    return mixing.mixture_rates(docs, labelled_languages(spark, tables), "lang", LANGUAGE_WEIGHTS)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    found = page_text.extract_pages(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    text = F.col("main_text").alias("text")
    return found.select("page_id", "url", text, F.char_length("main_text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings for every twentieth one."""
    table = read_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(table, "vec_id", "embedding", queries="id % 20 = 0", k=20)
