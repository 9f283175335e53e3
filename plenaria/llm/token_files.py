"""Token-id files: whole texts as Parquet list columns that allow selective reads.

Files hold documents in ascending id order.  ``ids`` is a list column written
with a dictionary or delta encoding, in row groups and pages of set sizes with
page indexes, so a reader of ``doc_id`` and ``n_tokens`` touches no ids, and a
filter on ``doc_id`` reads only the pages that may hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plenaria.llm.batches import text_slices
from plenaria.llm.tokens import encoder
from plenaria.session import bounded_broadcast

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode ``text`` of every document and write the ids under ``path``.

    ``encoding`` is ``dictionary`` or ``delta``.  Each document ends with
    ``end_id``.  A null or empty text holds that id alone.  Rows with a null
    ``doc_id`` come first; rows with equal ids stand in the order of their
    texts.  Other columns are not written.  An empty table gives empty files.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary).encode
        part, before = TaskContext.get().partitionId(), 0
        ending = np.array([end_id], "<u4").tobytes()
        for batch in text_slices(batches, "text"):
            found = [ids + ending for ids in encode_texts(batch.column("text").fill_null("").to_pylist())]
            sizes = np.array([len(ids) // 4 for ids in found], np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            ids = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4"))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(sizes), part, np.int32)),
                    pa.array(before + bounds[:-1]),
                    pa.array(sizes),
                    ids,
                ],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    )
    delta = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}
    options = {"dictionary": {"parquet.enable.dictionary": "true"}, "delta": delta}[encoding]
    (
        ordered.mapInArrow(encode, FILE_SCHEMA)
        .write.options(**options)
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("compression", "zstd")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files with ``start``, the number of ids before it in the corpus.

    The starts of the parts come from the narrow columns alone: one row per
    part is ordered, never the documents, and ids are not shuffled.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("base"))
    return files.join(bounded_broadcast(starts), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            names = [name for name in batch.schema.names if name != "ids"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"]
            )

    kept = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes if name != "ids")
    return tokens.mapInArrow(checksum, f"{kept}, ids_crc32 long")
