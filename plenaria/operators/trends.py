"""Support over time without fixed bins, its turning points, and how sure a rate is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.operators.rollcalls import ROLL_CALL

CHAMBER = "todos"
# Costs that differ by less are equal.
SAME_COST = 1e-9


def rolling_support(rated: DataFrame, days: int = 90) -> DataFrame:
    """Support of every member, party and the chamber over the last ``days`` days, for each day with votes.

    Votes of an earlier term never count.  Votes are added up per day first, so
    a window holds at most one row for each day of a term.
    """
    daily = rated.withColumn("chamber", F.lit(CHAMBER)).groupingSets(
        [["member_id", "term", "vote_date"], ["party", "term", "vote_date"], ["chamber", "term", "vote_date"]],
        "member_id", "party", "chamber", "term", "vote_date",
    ).agg(
        F.grouping("member_id").alias("no_member"),
        F.grouping("party").alias("no_party"),
        F.count_if("is_pro").alias("pro"),
        F.count("*").alias("total"),
    )
    kind = F.when(F.col("no_member") == 0, "member").when(F.col("no_party") == 0, "party").otherwise("chamber")
    entity = F.when(F.col("no_member") == 0, F.col("member_id")).when(F.col("no_party") == 0, F.col("party")).otherwise(F.col("chamber"))
    named = daily.select(kind.alias("kind"), entity.alias("id"), "term", "vote_date", "pro", "total")
    recent = Window.partitionBy("kind", "id", "term").orderBy(F.unix_date("vote_date")).rangeBetween(1 - days, 0)
    sums = named.select(
        "kind", "id", "term", "vote_date", F.sum("pro").over(recent).alias("pro_votes"), F.sum("total").over(recent).alias("total_votes")
    )
    return sums.withColumn("support", F.col("pro_votes") / F.col("total_votes"))


def _cost(pro: np.ndarray, total: np.ndarray) -> np.ndarray:
    def part(votes: np.ndarray) -> np.ndarray:
        return votes * np.log(np.where(votes > 0, votes, 1) / total)

    return -(part(pro) + part(total - pro))


def best_stretches(pro: np.ndarray, total: np.ndarray) -> list[int]:
    """Where the cheapest split of a series starts anew; of equally cheap ones the fewest and earliest breaks."""
    months, price = len(pro), np.log(total.sum())
    sum_pro, sum_total = np.concatenate([[0], np.cumsum(pro)]), np.concatenate([[0], np.cumsum(total)])
    # The best split of the months from each one on: its cost and its breaks.
    best: list[tuple[float, list[int]]] = [(0.0, [])] * (months + 1)
    for first in reversed(range(months)):
        after = np.arange(first + 1, months + 1)
        costs = _cost(sum_pro[after] - sum_pro[first], sum_total[after] - sum_total[first])
        costs += np.array([best[k][0] + (price if k < months else 0) for k in after])
        near = after[costs <= costs.min() + SAME_COST]
        breaks = min(([int(k), *best[k][1]] if k < months else [] for k in near), key=lambda ways: (len(ways), ways))
        best[first] = (float(costs[(breaks[0] if breaks else months) - first - 1]), breaks)
    return best[0][1]


def support_breaks(rated: DataFrame) -> DataFrame:
    """Split each member's months in a term where their support of the government changed.

    A stretch costs the uncertainty of its votes (their entropy) and each break
    the logarithm of the member's votes, so a break must explain more than
    chance would.  Of all possible splits the cheapest is returned, one row per
    stretch.  A member-term is a row of at most one entry per month.
    """
    month = F.trunc("vote_date", "month").alias("month")
    monthly = rated.groupBy("term", "member_id", month).agg(F.count_if("is_pro").alias("pro"), F.count("*").alias("total"))
    series = monthly.groupBy("term", "member_id").agg(F.array_sort(F.collect_list(F.struct("month", "pro", "total"))).alias("months"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for term, member, months in zip(*[batch.column(name).to_pylist() for name in ("term", "member_id", "months")]):
                pro, total = (np.array([each[name] for each in months]) for name in ("pro", "total"))
                starts = [0, *best_stretches(pro, total)]
                for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(months)]), 1):
                    counts = int(pro[a:b].sum()), int(total[a:b].sum())
                    rows.append((term, member, number, months[a]["month"], months[b - 1]["month"], *counts, counts[0] / counts[1]))
            columns = list(zip(*rows)) or [()] * 8
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)

    names = ["term", "member_id", "stretch", "first_month", "last_month", "pro_votes", "total_votes", "support"]
    kinds = [pa.string(), pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.int64(), pa.float64()]
    schema = "term string, member_id string, stretch int, first_month date, last_month date, pro_votes long, total_votes long, support double"
    return series.mapInArrow(split, schema)


def support_intervals(rated: DataFrame, resamples: int = 4000, level: float = 0.95) -> DataFrame:
    """Each party's and the chamber's support per term, with the interval that its roll calls leave open.

    Whole roll calls are drawn again, because their votes go together: each
    counts as often as a Poisson variable with mean 1 says.  The variables come
    from the roll call's own hash, so every run and partitioning gives the same
    rows, and one pass serves all resamples.  Per party and term only the sums
    of the resamples travel.
    """
    key = F.xxhash64("term", *ROLL_CALL).alias("key")
    counts = rated.groupBy("term", "party", key).agg(F.count_if("is_pro").alias("pro"), F.count("*").alias("total"))
    parties = counts.groupBy("term", "key").agg(F.collect_list(F.struct("party", "pro", "total")).alias("parties"))

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for term, key, parties in zip(*[batch.column(name).to_pylist() for name in ("term", "key", "parties")]):
                drawn = np.random.Generator(np.random.Philox(key=key % (1 << 64))).poisson(1, resamples)
                times = np.concatenate([[1], drawn])
                everyone = {"party": CHAMBER, "pro": sum(p["pro"] for p in parties), "total": sum(p["total"] for p in parties)}
                for each in [*parties, everyone]:
                    found = sums.setdefault((term, each["party"]), np.zeros((2, resamples + 1), np.int64))
                    found += np.outer([each["pro"], each["total"]], times)
        if sums:
            terms, names = zip(*sums)
            pro, total = ([value[k] for value in sums.values()] for k in (0, 1))
            columns = [pa.array(terms, pa.string()), pa.array(names, pa.string()), pa.array(pro), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["term", "party", "pro", "total"])

    def bound(table: pa.Table) -> pa.Table:
        pro, total = (np.sum(np.stack(table.column(name).to_numpy()), axis=0) for name in ("pro", "total"))
        rates = (pro[1:] / np.maximum(total[1:], 1))[total[1:] > 0]
        low, high = np.quantile(rates, [(1 - level) / 2, (1 + level) / 2]) if len(rates) else (np.nan, np.nan)
        columns = {"total_votes": [int(total[0])], "support": [pro[0] / total[0]], "low": [low], "high": [high]}
        return pa.table({"term": table.column("term").slice(0, 1), "party": table.column("party").slice(0, 1), **columns})

    partial = parties.mapInArrow(resample, "term string, party string, pro array<long>, total array<long>")
    schema = "term string, party string, total_votes long, support double, low double, high double"
    return partial.groupBy("term", "party").applyInArrow(bound, schema)
