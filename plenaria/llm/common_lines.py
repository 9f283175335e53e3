"""Removal of lines that many documents share, such as menus, notices and licence headers.

How many documents hold a line is kept in levelled runs: tables of line
digests, each sorted and dealt into the same buckets.  A new batch of documents
is merged with the runs there are; digests that are known to be common already
are left out of it, and the others become a run of their own.  When a level
holds ``FANOUT`` runs they are merged into one of the next level, so a digest
is written again only as often as there are levels.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from plenaria.llm.batches import BLANK, ByteHash, ascii_lower, saved, text_bytes, text_slices
from plenaria.session import fresh_dir

FANOUT = 4
# Common lines that so many documents of a batch hold are still counted, since they need care in joins.
HEAVY = 1_000
# Lines that make up at least one part in so many of all lines are sent to every task: never more than this.
MOST_FREQUENT = 10_000
_RUN = "digest long, documents long"


def line_digests(texts: pa.Array, least_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text row and 64-bit digest of every line, and whether its key has ``least_chars`` code points.

    A line's key has no white space at its ends and a-z for A-Z.  A null or empty text has one empty line.
    """
    data, rows = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(breaks, rows)) + 1)
    starts, ends = np.sort(np.concatenate([rows[:-1], breaks + 1])), np.sort(np.concatenate([breaks, rows[1:]]))
    visible = np.flatnonzero(~BLANK[data])
    first, after = np.searchsorted(visible, starts), np.searchsorted(visible, ends)
    filled = np.flatnonzero(after > first)
    begin, end = visible[first[filled]], visible[after[filled] - 1] + 1
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    digests, counted = np.zeros(len(row), np.int64), np.full(len(row), least_chars <= 0)
    digests[filled] = ByteHash(ascii_lower(data)).of(begin, end).view(np.int64)
    counted[filled] = chars[end] - chars[begin] >= least_chars
    return row, digests, counted


def _documents_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each different line of each row of ``docs`` (``text`` and its ``place``)."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, digests, counted = line_digests(batch.column("text"), least_chars)
            found = np.unique(np.rec.fromarrays([row[counted], digests[counted]], names="row,digest"))
            places = batch.column("place").take(pa.array(found["row"]))
            yield pa.RecordBatch.from_arrays([places, pa.array(found["digest"])], ["place", "digest"])

    return docs.mapInArrow(lines, "place struct<doc_id: long, version: long>, digest long")


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, least_documents: int, least_chars: int = 1):
        self._spark, self._least, self._chars = spark, least_documents, least_chars
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[tuple[str, DataFrame]]] = [[]]

    def _run(self, counts: DataFrame) -> tuple[str, DataFrame]:
        """Write counts as a sorted run whose buckets line up with those of all other runs."""
        name, path = f"line_run_{uuid.uuid4().hex[:12]}", fresh_dir(self._spark, "line-run")
        writer = counts.write.format("parquet").bucketBy(self._buckets, "digest").sortBy("digest")
        writer.option("path", path).saveAsTable(name)
        run = self._spark.table(name)
        # The files stay; only the name goes from the catalog.
        self._spark.sql(f"DROP TABLE {name}")
        return path, run

    def _merged(self, runs: list[tuple[str, DataFrame]]) -> DataFrame:
        together = self._spark.read.schema(_RUN).parquet(*[path for path, _ in runs])
        return together.groupBy("digest").agg(F.sum("documents").alias("documents"))

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch; every row of ``docs`` is a document of its own."""
        counts = _documents_lines(_placed(docs), self._chars).groupBy("digest").agg(F.count("*").alias("documents"))
        for _, run in sum(self._levels, []):
            known = run.where(F.col("documents") >= self._least).select(F.col("digest").alias("known"))
            counts = counts.join(known, (F.col("digest") == F.col("known")) & (F.col("documents") < HEAVY), "left_anti")
        self._levels[0].append(self._run(counts))
        for level, runs in enumerate(self._levels):
            if len(runs) < FANOUT:
                break
            if level + 1 == len(self._levels):
                self._levels.append([])
            self._levels[level + 1].append(self._run(self._merged(runs)))
            runs.clear()

    def common(self) -> DataFrame:
        """Digests of the lines that at least ``least_documents`` documents hold.

        ``documents`` falls short of their number by less than ``HEAVY`` for each batch.
        """
        runs = sum(self._levels, [])
        if not runs:
            return self._spark.createDataFrame([], _RUN)
        return self._merged(runs).where(F.col("documents") >= self._least)

    def strip(self, docs: DataFrame) -> DataFrame:
        """Take the common lines out of ``docs``; see :func:`remove_common_lines`."""
        names = [name for name in docs.columns if name not in ("text", "n_lines", "n_dropped")]
        packed = _placed(docs, _packed(names))
        chars, common = self._chars, saved(self.common(), "common-lines")
        # Frequent lines would meet in one task.  They are decided first and then dealt by document.
        total = common.agg(F.sum("documents")).first()[0] or 0
        often = common.where(F.col("documents") * MOST_FREQUENT >= total).select("digest", F.lit(True).alias("often"))
        known = _documents_lines(packed.select("place", "text"), chars).join(F.broadcast(often), "digest", "left")
        known = known.withColumn("dealt", F.when(F.col("often"), F.xxhash64("place")).otherwise(F.col("digest")))
        known = known.join(common.select(F.col("digest").alias("dealt"), F.lit(True).alias("shared")), "dealt", "left")
        marks = known.where("often or shared").groupBy("place").agg(F.collect_list("digest").alias("marks"))
        joined = packed.join(marks, "place", "left").select("row", "text", "marks")

        def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                texts, marked = batch.column("text"), batch.column("marks")
                row, digests, counted = line_digests(texts, chars)
                bounds = np.searchsorted(row, np.arange(len(texts) + 1))
                kept, dropped = texts.to_pylist(), np.zeros(len(texts), np.int64)
                for at in np.flatnonzero(marked.is_valid().to_numpy(zero_copy_only=False)):
                    mine = slice(bounds[at], bounds[at + 1])
                    gone = np.isin(digests[mine], marked[int(at)].values.to_numpy()) & counted[mine]
                    kept[at] = "\n".join(line for line, drop in zip(kept[at].split("\n"), gone) if not drop)
                    dropped[at] = gone.sum()
                columns = [batch.column("row"), pa.array(kept, pa.string()), pa.array(np.diff(bounds)), pa.array(dropped)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_lines", "n_dropped"])

        counts = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
        cleaned = joined.mapInArrow(remove, StructType([*joined.schema.fields[:2], *counts]))
        back = ["text" if name == "text" else F.col("row")[name].alias(name) for name in docs.columns if name in (*names, "text")]
        return cleaned.select(*back, "n_lines", "n_dropped")


def _packed(names: list[str]) -> Column:
    """The named columns as one struct, so that no helper column can clash with them."""
    return F.struct(*[F.col(f"`{name}`") for name in names]).alias("row")


def _placed(docs: DataFrame, *more: Column) -> DataFrame:
    """Name each row's text by its id and hash; rows that agree in both hold the same lines."""
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))
    return docs.select(place.alias("place"), F.col("text").cast("string").alias("text"), *more)


def remove_common_lines(docs: DataFrame, least_documents: int = 10, least_chars: int = 1, batches: int = 6) -> DataFrame:
    """Drop every line that at least ``least_documents`` documents hold, in all of them.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; those with fewer than ``least_chars`` code points are
    never dropped.  The documents are counted in ``batches`` parts.  All
    columns stay; ``text`` holds the other lines, and ``n_lines`` (before) and
    ``n_dropped`` replace columns of these names.  No row vanishes.  A null
    text stays null and counts as one empty line.  Every row counts as a
    document, repeated rows and rows with a null ``doc_id`` too.
    """
    runs = LineRuns(docs.sparkSession, least_documents, least_chars)
    for part in range(batches):
        runs.add(docs.where(F.pmod(F.xxhash64("text"), F.lit(batches)) == part))
    return runs.strip(docs)
