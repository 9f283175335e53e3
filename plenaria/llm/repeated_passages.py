"""Removal of passages that repeat across documents, by content-defined chunks.

A gear rolling hash runs over the bytes of each text; a text is cut after the
words whose hash is the least of some window of words.  Cuts depend only on
nearby words, so text inserted elsewhere never moves them, and every passage of
enough words holds a cut.  The words up to each cut are the chunk that the others
are measured by: where several documents have one digest, all runs of the least
length are matched, so a passage is found to its true ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import ByteHash, mixed, saved, text_bytes, text_slices, word_bounds

# The gear hash covers this many bytes, and so at most half as many words.
REACH = 16
# Of so many words in a row at least one is followed by a cut.
WINDOW = 17
MOST_FREQUENT = 10_000
_PLACES = "digest long, doc_id long, version long, word int"
_GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray, rows: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The 32-bit gear hash of each text up to the bytes ``at``, restarted for every row."""
    sums = _GEAR[data]
    # Two bits a byte, so that bytes further back than REACH have left the 32 bits.
    for step in (1, 2, 4, 8):
        sums[step:] = sums[step:] + (sums[:-step] << np.uint32(2 * step))
    values, first = sums[at], rows[row]
    gone = at - first + 1
    early = np.flatnonzero((gone < REACH) & (first > 0))
    values[early] -= sums[first[early] - 1] << (2 * gone[early]).astype(np.uint32)
    return values


def chunks(texts: pa.Array, known: int = REACH // 2 + 1) -> tuple[np.ndarray, ...]:
    """Row, digest, first byte, byte after the end and number of words of every chunk, in order.

    The digest covers the ``known`` words up to the chunk's end, across earlier cuts, and is 0 where the text has fewer.
    """
    data, rows = text_bytes(texts)
    starts, ends, bounds = word_bounds(data, rows)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    values = gear_hashes(data, rows, ends - 1, row).astype(np.int64)
    # The last of equal hashes counts, so that a repeated word is cut too.
    cut = np.zeros(len(values), bool)
    if len(values) >= WINDOW:
        views = np.stack([values[k : len(values) - WINDOW + 1 + k] for k in reversed(range(WINDOW))])
        whole = row[: len(values) - WINDOW + 1] == row[WINDOW - 1 :]
        cut[(np.arange(len(whole)) + WINDOW - 1 - views.argmin(axis=0))[whole]] = True
    cut[bounds[1:][np.diff(bounds) > 0] - 1] = True
    last = np.flatnonzero(cut)
    first = np.concatenate([[0], last[:-1] + 1])
    whole = last - bounds[row[last]] + 1 >= known
    digests = np.zeros(len(last), np.int64)
    digests[whole] = ByteHash(data).of(starts[last[whole] - known + 1], ends[last[whole]]).view(np.int64)
    return row[first], digests, starts[first] - rows[row[first]], ends[last] - rows[row[first]], last - first + 1


def _chunk_rows(texts: DataFrame, known: int) -> DataFrame:
    """The last word of every chunk with ``known`` words before its end."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            row, digests, _, _, words = chunks(batch.column("text"), known)
            total = np.cumsum(words)
            before = (total - words)[np.searchsorted(row, row)] if len(row) else total
            some = digests != 0
            yield _places(batch, row[some], digests[some], (total - before - 1)[some])

    return texts.mapInArrow(cut, _PLACES)


def _places(batch: pa.RecordBatch, row: np.ndarray, digests: np.ndarray, word: np.ndarray) -> pa.RecordBatch:
    taken = pa.array(row, pa.int64())
    columns = [pa.array(digests, pa.int64()), batch.column("doc_id").take(taken), batch.column("version").take(taken)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(word, pa.int32())], ["digest", "doc_id", "version", "word"])


def _run_rows(texts: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words that holds one of the text's ``near`` words (null: every run)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, rows = text_bytes(batch.column("text"))
            starts, ends, bounds = word_bounds(data, rows)
            wanted = np.zeros(len(starts) + 1, np.int64)
            for at, near in enumerate(batch.column("near")):
                first, after = bounds[at], bounds[at + 1] - size + 1
                if after <= first:
                    continue
                words = near.values.to_numpy() if near.is_valid else np.arange(0, bounds[at + 1] - first, size)
                np.add.at(wanted, np.clip(first + words - size + 1, first, after), 1)
                np.add.at(wanted, np.clip(first + words + 1, first, after), -1)
            begin = np.flatnonzero(np.cumsum(wanted) > 0)
            row = np.searchsorted(bounds, begin, "right") - 1
            digests = ByteHash(data).of(starts[begin], ends[begin + size - 1]).view(np.int64)
            yield _places(batch, row, digests, begin - bounds[row])

    return texts.mapInArrow(run, _PLACES)


def _shared(places: DataFrame, by: str) -> DataFrame:
    """The digests that differ in column ``by``, with its least value."""
    known = places.groupBy("digest").agg(F.min(by).alias("first"), F.max(by).alias("last"), F.count("*").alias("uses"))
    return known.where("first != last").select("digest", "first", "uses")


def _with_first(places: DataFrame, shared: DataFrame) -> DataFrame:
    """Add the ``first`` of each place's digest; places whose digest is not shared go.

    A digest that makes up one place in ``MOST_FREQUENT`` or more would fill a
    task.  There can't be more of these than that number, so they are sent to
    every task, and their places are dealt by document.
    """
    shared = saved(shared, "shared-digests")
    total = shared.agg(F.sum("uses")).first()[0] or 0
    often = shared.where(F.col("uses") * MOST_FREQUENT >= total).select("digest", F.col("first").alias("often"))
    known = places.join(F.broadcast(often), "digest", "left")
    spread = F.when(F.col("often").isNull(), F.col("digest")).otherwise(F.xxhash64("doc_id", "word"))
    rare = shared.select(F.col("digest").alias("dealt"), "first")
    joined = known.withColumn("dealt", spread).join(rare, "dealt", "left").withColumn("first", F.coalesce("often", "first"))
    return joined.where("first is not null").drop("often", "dealt")


def remove_repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Take passages out of every document but the first (smallest ``doc_id``) that holds them.

    A passage is a run of at least ``least_words`` words that one earlier
    document has too, byte for byte.  All columns stay; ``text`` holds the
    rest and ``removed`` lists what was taken as character positions in the
    old text (``start``, ``length``).  Documents never vanish, even if nothing
    is left of their text.  Null texts stay null.  Repetition inside one
    document, or among rows that share a ``doc_id``, is left alone, and so are
    rows with a null ``doc_id``.
    """
    names = docs.columns
    texts = docs.withColumn("text", F.col("text").cast("string"))
    version = F.xxhash64("text")
    named = texts.select(F.col("doc_id").cast("long"), "text", version.alias("version")).where("doc_id is not null")
    ids = named.select("doc_id", "version")
    # Exact copies of a whole text go as a whole; only its first document is compared further.
    first = ids.groupBy("version").agg(F.min("doc_id").alias("first"), F.count("*").alias("uses")).where("uses > 1")
    copies = ids.join(first, "version").where("doc_id > first").select("doc_id", "version").distinct()
    if least_words >= REACH // 2 + WINDOW:
        cuts = _chunk_rows(named, least_words - WINDOW + 1)
        near = _with_first(cuts, _shared(cuts, "version")).groupBy("doc_id", "version").agg(F.collect_set("word").alias("near"))
    else:
        near = ids.distinct().withColumn("near", F.lit(None).cast("array<int>"))
    named = named.join(near.join(copies, ["doc_id", "version"], "left_anti"), ["doc_id", "version"])
    runs = saved(_run_rows(named, least_words), "runs")
    later = _with_first(runs, _shared(runs, "doc_id")).where("doc_id > first")
    # As long as one document at most; an empty list stands for the whole text.
    marks = later.groupBy("doc_id", "version").agg(F.collect_set("word").alias("_marks"))
    marks = marks.union(copies.withColumn("_marks", F.array().cast("array<int>")))
    marks = marks.withColumnsRenamed({"doc_id": "_marked", "version": "_version"})
    same = (texts.doc_id.cast("long") == marks["_marked"]) & (F.xxhash64(texts.text) == marks["_version"])
    joined = texts.join(marks, same, "left").drop("_marked", "_version")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            data, rows = text_bytes(texts)
            starts, _, bounds = word_bounds(data, rows)
            rest, removed = texts.to_pylist(), [[] for _ in range(len(texts))]
            marked = batch.column("_marks")
            for at in np.flatnonzero(marked.is_valid().to_numpy(zero_copy_only=False)):
                first = starts[bounds[at] : bounds[at + 1]] - rows[at]
                marks = marked[int(at)].values.to_numpy()
                if not len(marks):
                    marks = np.arange(len(first) - least_words + 1)
                if len(marks):
                    rest[at], removed[at] = _cut_out(rest[at], marks, first, least_words)
            kept = [pa.array(rest, pa.string()) if name == "text" else batch.column(name) for name in names]
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*kept, spans], [*names, "removed"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)
    return joined.mapInArrow(remove, f"{schema}, removed array<struct<start: long, length: long>>")


def _cut_out(text: str, marks: np.ndarray, first: np.ndarray, size: int) -> tuple[str, list[dict[str, int]]]:
    """Take out the runs of ``size`` words that begin at the words ``marks``; ``first`` has every word's first byte."""
    steps = np.zeros(len(first) + 1, np.int64)
    steps[marks] += 1
    np.add.at(steps, marks + size, -1)
    known = np.cumsum(steps) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known]).astype(np.int8)))
    data, rest, spans, done, chars = text.encode(), [], [], 0, 0
    for a, b in zip(edges[::2], edges[1::2]):
        start, end = int(first[a]), int(first[b]) if b < len(first) else len(data)
        before, gone = data[done:start].decode(), data[start:end].decode()
        spans.append({"start": chars + len(before), "length": len(gone)})
        rest.append(before)
        chars, done = chars + len(before) + len(gone), end
    return "".join([*rest, data[done:].decode()]), spans
