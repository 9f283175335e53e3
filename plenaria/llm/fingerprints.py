"""Document fingerprints by consistent weighted sampling.

Every text is a bag of words.  For each of the samples, every word draws gamma
variables from its own hash, and the word with the least value for its count
is taken together with its quantised weight.  Two texts take the same sample
with a probability equal to their generalised Jaccard similarity, the sum of
the smaller counts over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import ByteHash, ascii_lower, mixed, text_bytes, text_slices, word_bounds

SAMPLES = 128
# Words whose draws a worker keeps, and the words of one text that are compared at a time.
KEPT_WORDS = 1 << 16
_STREAMS = np.uint64(0xD1342543DE82EF95) * np.arange(3 * SAMPLES, dtype=np.uint64)
# Words drawn at a time, few enough for the processor's cache.
_STEP = 128


class Draws:
    """Per word and sample: the value at weight 1, the gamma variable r and the offset beta.

    All are drawn from the word's whole 64-bit hash.  The table only saves
    drawing them again for words that come often; when it is full the words in use stay.
    """

    def __init__(self) -> None:
        self._table = [np.empty((KEPT_WORDS, SAMPLES), np.float32) for _ in range(3)]
        self._words = np.zeros(0, np.uint64)
        self._order = np.zeros(0, np.int64)

    def add(self, words: np.ndarray) -> None:
        """Make sure that the table has these different words, at most ``KEPT_WORDS``."""
        fresh = np.setdiff1d(words, self._words, assume_unique=True)
        if not len(fresh):
            return
        if len(self._words) + len(fresh) > KEPT_WORDS:
            known = np.isin(self._words, words, assume_unique=True)
            self._words, places = self._words[known], self._order[known]
            for whole in self._table:
                whole[: len(places)] = whole[places]
            self._order = np.arange(len(places))
        used = len(self._words)
        for start in range(0, len(fresh), _STEP):
            part = fresh[start : start + _STEP]
            # Two numbers of 32 bits from each hash.
            drawn = mixed(part[:, None] + _STREAMS).view(np.uint32).reshape(len(part), 6, SAMPLES)
            uniform = (drawn.astype(np.float32) + np.float32(0.5)) * np.float32(2**-32)
            r, beta = -np.log(uniform[:, 0] * uniform[:, 1]), uniform[:, 2]
            least = np.log(-np.log(uniform[:, 3] * uniform[:, 4])) + r * beta - r
            for whole, values in zip(self._table, (least, r, beta)):
                whole[used + start : used + start + len(part)] = values
        words, places = np.concatenate([self._words, fresh]), np.concatenate([self._order, np.arange(used, used + len(fresh))])
        order = np.argsort(words)
        self._words, self._order = words[order], places[order]

    def samples(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least value of these words for every sample, and the word and quantised weight that have it, as one hash."""
        least, r, beta = self._table
        places = self._order[np.searchsorted(self._words, words)]
        values, often = least[places], np.flatnonzero(counts > 1)
        some = places[often]
        steps = np.floor(np.log(counts[often], dtype=np.float32)[:, None] / r[some] + beta[some])
        values[often] -= r[some] * steps
        taken, each = values.argmin(axis=0), np.arange(SAMPLES)
        # Words that occur once have weight 0.
        row = np.full(len(words), len(often))
        row[often] = np.arange(len(often))
        weight = np.vstack([steps, np.zeros(SAMPLES, np.float32)])[row[taken], each].astype(np.int64).view(np.uint64)
        return values[taken, each], mixed(words[taken] ^ mixed(weight + np.uint64(1)))


@lru_cache(maxsize=1)
def _draws() -> Draws:
    """The worker process's table."""
    return Draws()


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 16-bit samples for each text; all zero for a text without words."""
    draws = _draws()
    data, rows = text_bytes(texts)
    data = ascii_lower(data)
    starts, ends, bounds = word_bounds(data, rows)
    words = ByteHash(data).of(starts, ends)
    different = np.unique(words)
    together = len(different) <= KEPT_WORDS
    if together:
        draws.add(different)
    out = np.zeros((len(texts), SAMPLES), np.uint16)
    for row in np.flatnonzero(np.diff(bounds)):
        found, counts = np.unique(words[bounds[row] : bounds[row + 1]], return_counts=True)
        best, chosen = np.full(SAMPLES, np.inf, np.float32), np.zeros(SAMPLES, np.uint64)
        for start in range(0, len(found), KEPT_WORDS):
            part = slice(start, start + KEPT_WORDS)
            if not together:
                draws.add(found[part])
            values, samples = draws.samples(found[part], counts[part])
            better = values < best
            best[better], chosen[better] = values[better], samples[better]
        out[row] = chosen >> np.uint64(48)
    return out


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare them.

    In the edited copy the second half of the text is replaced by the start of
    the next document in descending ``doc_id`` (after the last: the first).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the shares of equal samples with the edited
    text and with the next document (``near_edited``, ``near_next``).

    Null texts count as empty; texts without words have equal fingerprints.
    Rows with a null ``doc_id`` come last, rows with equal ids stand in the
    order of their texts' hashes.  An empty table gives an empty result.

    Texts move once: each goes to the bucket of its id range, and the first of
    a bucket also to the bucket before it.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("tie", F.xxhash64("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select(F.col("place").cast("double").alias("at")).approxQuantile(
        ["at"], [k / buckets for k in range(1, buckets)], 0.1 / buckets
    )[0]
    # An empty table has no cuts.
    splits = [float("-inf"), *(sorted(set(cuts)) or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(
        rows.withColumn("at", F.col("place").cast("double"))
    )
    dealt = dealt.withColumn("bucket", F.col("bucket").cast("int")).drop("at")
    # One row per bucket.
    heads = dealt.groupBy("bucket").agg(F.max(F.struct("place", "tie")).alias("head")).orderBy(F.desc("bucket")).collect()
    before = [(*row.head, heads[k - 1].bucket, k == 0) for k, row in enumerate(heads)]
    first = spark.createDataFrame(before, "place long, tie long, earlier int, wraps boolean")
    copies = dealt.join(F.broadcast(first), ["place", "tie"]).select(
        "doc_id", "text", "place", "tie", F.col("earlier").alias("bucket"), F.when(F.col("wraps"), 2).otherwise(1).alias("ahead")
    )
    placed = dealt.select("doc_id", "text", "place", "tie", "bucket", F.lit(0).alias("ahead")).union(copies)
    ordered = placed.repartition("bucket").sortWithinPartitions("bucket", "ahead", F.desc("place"), F.desc("tie"))
    return ordered.drop("place", "tie").mapInArrow(
        _compare_with_next,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _compare_with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None
    for batch in text_slices(batches, "text"):
        together = batch if held is None else pa.concat_batches([held, batch])
        held = together.slice(together.num_rows - 1)
        bucket, ahead = together.column("bucket").to_numpy(), together.column("ahead").to_numpy()
        own = np.flatnonzero((ahead[:-1] == 0) & (bucket[:-1] == bucket[1:]))
        if not len(own):
            continue
        texts = together.column("text").to_pylist()
        edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in own]
        plain, changed = fingerprints(together.column("text")), fingerprints(pa.array(edited, pa.string()))
        yield pa.RecordBatch.from_arrays(
            [
                together.column("doc_id").take(pa.array(own)),
                pa.array([len(texts[k]) for k in own], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array([samples.tobytes().hex() for samples in plain[own]]),
                pa.array([samples.tobytes().hex() for samples in changed]),
                pa.array((plain[own] == changed).mean(axis=1)),
                pa.array((plain[own] == plain[own + 1]).mean(axis=1)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
