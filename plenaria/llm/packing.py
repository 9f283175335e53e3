"""Packing token pieces into sequences by minimum bin slack.

Each sequence is filled by a subset-sum search over the lengths that are left:
a bitset marks every total that some combination reaches, and the fullest one
is taken.  The search needs only how many pieces have each length, so its
input never exceeds the sequence length however large the corpus is, and a
combination is used as often as the counts allow before the next search.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.llm.batches import saved, text_slices
from plenaria.llm.tokens import encoder


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of each document, closed by ``end_id``, cut into pieces of ``capacity`` ids.

    Only the last piece of a document may be shorter.  ``ids`` holds them as
    little-endian unsigned 32-bit numbers.  Null and empty texts give one piece
    with the end id alone; repeated rows give their pieces again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(vocabulary).encode
        ending, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in text_slices(batches, "text"):
            rows = []
            texts = batch.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode_texts(texts)):
                ids += ending
                for piece, first in enumerate(range(0, len(ids), width)):
                    part = ids[first : first + width]
                    rows.append((doc_id, piece, first // 4, len(part) // 4, part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fullest_combination(left: Counter[int], capacity: int) -> Counter[int]:
    """The longest piece that is left plus the lengths that fill its sequence best.

    Longer pieces are tried first, which keeps the short ones for later gaps.
    """
    longest = max(left)
    target, reached = capacity - longest, 1
    within = (1 << (target + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        spare = min(left[length] - (length == longest), target // length)
        times = 1
        while spare > 0 and not reached >> target & 1:
            times = min(times, spare)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & within
            spare -= times
            times *= 2
        if reached >> target & 1:
            break
    total, found = reached.bit_length() - 1, Counter({longest: 1})
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            found[length] += times
            total -= length * times
    return found


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[Counter[int], int]]:
    """Combinations of lengths with how many sequences use each; together they use every piece."""
    left, plan = Counter({length: n for length, n in counts.items() if n}), []
    while left:
        found = fullest_combination(left, capacity)
        times = min(left[length] // n for length, n in found.items())
        plan.append((found, times))
        for length, n in found.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    The pieces of a sequence stand end to end from offset 0 and never exceed
    the capacity.  Every input row is placed, repeated rows included.  A length
    that is null or out of range stops the job.  An empty table stays empty.
    """
    names = pieces.columns
    wrong = F.col("length").isNull() | ~F.col("length").between(1, capacity)
    message = F.lit(f"piece lengths must lie between 1 and {capacity}")
    checked = pieces.withColumn("length", F.when(wrong, F.raise_error(message)).otherwise(F.col("length")).cast("long"))

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            within = np.empty(len(lengths), np.int64)
            ordered = lengths[order]
            within[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(within + seen[lengths])],
                [*batch.schema.names, "_part", "_nth"],
            )
            seen += np.bincount(lengths, minlength=capacity + 1)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in checked.dtypes)
    rows = saved(checked.mapInArrow(numbered, f"{schema}, _part int, _nth long"), "pieces")
    counts = rows.groupBy("_part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    # One row per length: at most as many as the capacity.
    totals = {row.length: row.n for row in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(packing_plan(totals, capacity))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("_base").to_numpy() + batch.column("_nth").to_numpy()
            sequence, offset = np.empty(len(ranks), np.int64), np.empty(len(ranks), np.int64)
            for length in np.unique(lengths):
                here = np.flatnonzero(lengths == length)
                first, each, base, start = slots[int(length)]
                slot = np.searchsorted(first, ranks[here], "right") - 1
                nth = ranks[here] - first[slot]
                sequence[here] = base[slot] + nth // each[slot]
                offset[here] = start[slot] + nth % each[slot] * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(sequence), pa.array(offset)],
                [*names, "sequence_id", "offset"],
            )

    return rows.join(bases, ["_part", "length"]).mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def _slots(plan: list[tuple[Counter[int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: from which rank on a combination takes its pieces, how many a sequence
    holds, the combination's first sequence, and where in a sequence they start."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: Counter[int] = Counter()
    sequences = 0
    for found, times in plan:
        start = 0
        for length, each in found.items():
            slots.setdefault(length, []).append((taken[length], each, sequences, start))
            taken[length] += each * times
            start += length * each
        sequences += times
    return {length: tuple(np.array(column, np.int64) for column in zip(*rows)) for length, rows in slots.items()}
