"""Term-anchored calendar bins and support series per party, chamber and member.

Bins are computed arithmetically from a vote's month index, so no range join
or sort is needed: ``bin = floor((month(date) - month(anchor)) / months)``
where the anchor is the first month start on or after the term's start and
bin -1 is the stub before it.  Series are aggregated first and only then
widened to every bin of the term, so gap filling works on at most one
term's bins per entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.dates import ballot_order, earliest_of, end_of_day, month_index, start_of_day
from plenaria.functions.rounding import complement_rate, rate
from plenaria.session import bounded_broadcast

SERIES_COLUMNS = [
    "bin_start",
    "bin_end",
    "pro_pct",
    "anti_pct",
    "pro_votes",
    "anti_votes",
    "total_votes",
    "roll_calls",
]

CHAMBER_LABEL = "todos"


def check_months(months: int) -> int:
    if not isinstance(months, int) or isinstance(months, bool) or not 1 <= months <= 12:
        raise ValueError(f"months must be an integer from 1 to 12, got {months!r}")
    return months


def _anchor(start: F.Column) -> F.Column:
    return F.when(F.dayofmonth(start) == 1, start).otherwise(
        F.add_months(F.trunc(start, "MM"), 1)
    )


def _with_anchor(terms: DataFrame) -> DataFrame:
    return terms.select(
        "term",
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        _anchor(F.col("start_date")).alias("_anchor"),
    )


def _bin_bounds(idx: F.Column, months: int) -> tuple[F.Column, F.Column]:
    start = F.when(idx < 0, F.col("_start")).otherwise(
        F.add_months(F.col("_anchor"), idx * months)
    )
    next_start = F.add_months(F.col("_anchor"), (idx + 1) * months)
    next_start = F.when(idx < 0, F.col("_anchor")).otherwise(next_start)
    end = F.least(
        start_of_day(next_start) - F.expr("INTERVAL '1' SECOND"), end_of_day(F.col("_end"))
    )
    return start_of_day(start), end


def term_calendar(terms: DataFrame, months: int = 1) -> DataFrame:
    """Every bin of every term: ``term, bin_index, bin_start, bin_end``.

    Bins of a term cover it with no gap or overlap: a stub (index -1) from a
    mid-month start to the anchor, then one bin every ``months`` months, the
    last clipped to the term's end.  A term shorter than its first bin gets
    one clipped bin.
    """
    months = check_months(months)
    t = _with_anchor(terms)
    regular = F.when(
        F.col("_anchor") <= F.col("_end"),
        F.floor((month_index(F.col("_end")) - month_index(F.col("_anchor"))) / months) + 1,
    ).otherwise(0)
    first = F.when(F.col("_start") < F.col("_anchor"), -1).otherwise(0)
    idx = F.col("bin_index")
    bin_start, bin_end = _bin_bounds(idx, months)
    return (
        t.withColumn(
            "bin_index", F.explode(F.sequence(first.cast("int"), (regular - 1).cast("int")))
        )
        .select("term", "bin_index", bin_start.alias("bin_start"), bin_end.alias("bin_end"))
    )


def assign_bins(votes: DataFrame, terms: DataFrame, months: int = 1) -> DataFrame:
    """Add ``bin_index`` and ``bin_start`` to each vote; votes outside their term drop."""
    months = check_months(months)
    t = bounded_broadcast(_with_anchor(terms))
    d = F.col("vote_date")
    idx = F.when(d < F.col("_anchor"), F.lit(-1)).otherwise(
        F.floor((month_index(d) - month_index(F.col("_anchor"))) / months).cast("int")
    )
    bin_start, _ = _bin_bounds(F.col("bin_index"), months)
    return (
        votes.join(t, "term")
        .where(d.between(F.col("_start"), F.col("_end")))
        .withColumn("bin_index", idx)
        .withColumn("bin_start", bin_start)
        .drop("_start", "_end", "_anchor")
    )


def _bin_counts(binned: DataFrame, keys: Sequence[str], extra: Sequence = ()) -> DataFrame:
    return binned.groupBy(*keys, "term", "bin_index").agg(
        F.count(F.lit(1)).alias("total_votes"),
        F.count_if(F.col("is_pro")).alias("pro_votes"),
        F.count_distinct("roll_call_id").alias("roll_calls"),
        *extra,
    )


def _widen(counts: DataFrame, calendar: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every bin of the term for each entity-term with votes; empty bins get 0 counts.

    The non-empty bins of an entity-term are gathered into one map (at most
    the term's bin count, whatever the data volume), joined to the term's
    broadcast bin list and exploded, so the aggregate is computed once and
    the windows that follow reuse the (entity, term) partitioning.
    """
    values = [c for c in counts.columns if c not in (*keys, "term", "bin_index")]
    per_entity = counts.groupBy(*keys, "term").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.col("bin_index"), F.struct(*[F.col(c) for c in values])))
        ).alias("_filled")
    )
    bins = calendar.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("bin_index", "bin_start", "bin_end"))).alias("_bins")
    )
    exploded = per_entity.join(bounded_broadcast(bins), "term").select(
        *keys, "term", "_filled", F.explode("_bins").alias("_b")
    )
    found = F.try_element_at(F.col("_filled"), F.col("_b.bin_index"))
    counted = ("total_votes", "pro_votes", "roll_calls")
    return exploded.select(
        *keys,
        "term",
        F.col("_b.bin_index").alias("bin_index"),
        F.col("_b.bin_start").alias("bin_start"),
        F.col("_b.bin_end").alias("bin_end"),
        *[
            (F.coalesce(found.getField(c), F.lit(0).cast("long")) if c in counted else found.getField(c)).alias(c)
            for c in values
        ],
    )


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pro_pct": rate("pro_votes", "total_votes"),
            "anti_pct": complement_rate("pro_votes", "total_votes"),
            "anti_votes": F.col("total_votes") - F.col("pro_votes"),
        }
    )


def trim_empty_edges(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop empty bins before the first and after the last non-empty bin.

    The window holds one entity-term, so at most one term's bins.
    """
    w = Window.partitionBy(*keys, "term")
    filled = F.when(F.col("total_votes") > 0, F.col("bin_start"))
    return (
        series.withColumn("_lo", F.min(filled).over(w))
        .withColumn("_hi", F.max(filled).over(w))
        .where(F.col("bin_start").between(F.col("_lo"), F.col("_hi")))
        .drop("_lo", "_hi")
    )


def forward_fill_gaps(series: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Carry ``columns`` of the nearest earlier non-empty bin into empty bins.

    Counts stay 0 and nothing crosses a term boundary (the window is per
    entity and term).
    """
    w = (
        Window.partitionBy(*keys, "term")
        .orderBy("bin_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    empty = F.col("total_votes") == 0
    return series.withColumns(
        {c: F.when(empty, F.last(F.col(c), ignorenulls=True).over(w)).otherwise(F.col(c)) for c in columns}
    )


def _series(
    binned: DataFrame,
    terms: DataFrame,
    keys: Sequence[str],
    months: int,
    adjust: bool,
) -> DataFrame:
    calendar = term_calendar(terms, months)
    series = _rates(_widen(_bin_counts(binned, keys), calendar, keys))
    if adjust:
        series = forward_fill_gaps(trim_empty_edges(series, keys), keys, ["pro_pct", "anti_pct"])
    return series


def party_series(votes: DataFrame, terms: DataFrame, months: int = 1, adjust: bool = True) -> DataFrame:
    """Support per party, term and bin.

    ``adjust`` trims empty edge bins and carries rates into interior gaps;
    without it every bin of the term is returned, empty ones with zero counts
    and NULL rates.
    """
    binned = assign_bins(votes, terms, months)
    return _series(binned, terms, ["party"], months, adjust).select("party", "term", *SERIES_COLUMNS)


def chamber_series(votes: DataFrame, terms: DataFrame, months: int = 1, adjust: bool = True) -> DataFrame:
    """The party series pooled over the whole chamber, labelled ``todos``.

    Roll calls are recounted over the chamber, not summed over parties.
    """
    binned = assign_bins(votes, terms, months).withColumn("party", F.lit(CHAMBER_LABEL))
    return _series(binned, terms, ["party"], months, adjust).select("party", "term", *SERIES_COLUMNS)


def bin_opening_affiliation(binned: DataFrame) -> DataFrame:
    """Party and state of each member's first vote in each bin (not the most frequent)."""
    return (
        binned.groupBy("member_id", "term", "bin_index", "bin_start")
        .agg(earliest_of(F.struct("party", "state")).alias("_first"))
        .select("member_id", "term", "bin_index", "bin_start", "_first.party", "_first.state")
    )


def member_series(votes: DataFrame, terms: DataFrame, months: int = 1, adjust: bool = True) -> DataFrame:
    """Support per member, term and bin.

    ``member_name`` is the member's latest in the term; party and state are
    those of the first vote in each bin.  With ``adjust``, interior empty bins
    repeat the previous party and rates and leave state NULL; without it
    empty bins have NULL rates, party and state.
    """
    binned = assign_bins(votes, terms, months)
    keys = ["member_id"]
    counts = _bin_counts(
        binned,
        keys,
        [
            earliest_of(F.struct("party", "state")).alias("_first"),
            F.max(F.struct(ballot_order().alias("o"), F.col("member_name").alias("v"))).alias("_name"),
        ],
    ).withColumns({"party": F.col("_first.party"), "state": F.col("_first.state")}).drop("_first")
    calendar = term_calendar(terms, months)
    series = _rates(_widen(counts, calendar, keys))
    member_term = Window.partitionBy("member_id", "term")
    series = series.withColumn("member_name", F.max("_name").over(member_term).getField("v"))
    if adjust:
        series = forward_fill_gaps(
            trim_empty_edges(series, keys), keys, ["pro_pct", "anti_pct", "party"]
        )
    return series.select("member_id", "member_name", "party", "state", "term", *SERIES_COLUMNS)


# Series families of the chart scales and the entity column of each.
FAMILY_KEYS = {"partidos": "party", "deputados": "member_id", "todos": None}


def monthly_family_counts(votes: DataFrame, terms: DataFrame) -> DataFrame:
    """Pro and total votes of every non-empty monthly bin, per party, per member and for the chamber.

    One aggregate over three grouping sets shuffles the votes once for all
    three families, after map-side partial counts.  Columns: ``family``,
    ``entity`` (NULL for the chamber), ``term``, ``bin_index``,
    ``pro_votes``, ``total_votes``.
    """
    binned = assign_bins(votes, terms, 1)
    sets = [[key, "term", "bin_index"] if key else ["term", "bin_index"] for key in FAMILY_KEYS.values()]
    counts = binned.groupingSets(sets, "party", "member_id", "term", "bin_index").agg(
        F.count(F.lit(1)).alias("total_votes"),
        F.count_if(F.col("is_pro")).alias("pro_votes"),
        F.grouping("party").alias("_no_party"),
        F.grouping("member_id").alias("_no_member"),
    )
    family = (
        F.when(F.col("_no_party") == 0, F.lit("partidos"))
        .when(F.col("_no_member") == 0, F.lit("deputados"))
        .otherwise(F.lit("todos"))
    )
    entity = F.when(F.col("_no_party") == 0, F.col("party")).otherwise(F.col("member_id"))
    return counts.select(
        family.alias("family"), entity.alias("entity"), "term", "bin_index", "pro_votes", "total_votes"
    )


def coarsen_bins(monthly: DataFrame, months: int) -> DataFrame:
    """Sum monthly bin counts into bins of ``months`` months.

    Bins of every frequency share the term's anchor, so monthly bin ``i``
    lies in bin ``floor(i / months)`` and the stub (-1) stays the stub.
    """
    months = check_months(months)
    if months == 1:
        return monthly
    idx = F.when(F.col("bin_index") < 0, F.lit(-1)).otherwise(
        F.floor(F.col("bin_index") / months).cast("int")
    )
    return monthly.groupBy("family", "entity", "term", idx.alias("bin_index")).agg(
        F.sum("pro_votes").alias("pro_votes"), F.sum("total_votes").alias("total_votes")
    )


def bin_peaks(monthly: DataFrame, family: str, months: int) -> DataFrame:
    """Pro and anti counts of every non-empty bin of one family at one frequency.

    The largest count of a series always sits in a non-empty bin, so chart
    scales need only these sums, not the widened and filled series.
    """
    bins = coarsen_bins(monthly.where(F.col("family") == family), months)
    return bins.select(
        F.col("pro_votes"), (F.col("total_votes") - F.col("pro_votes")).alias("anti_votes")
    )


def series_maxima(
    party_bins: DataFrame, member_bins: DataFrame, chamber_bins: DataFrame
) -> DataFrame:
    """Largest single-bin pro or anti count per series family, for chart scales.

    Each input has ``pro_votes`` and ``anti_votes`` per bin: a series or the
    output of :func:`bin_peaks`.
    """
    def peak(df: DataFrame, family: str) -> DataFrame:
        return df.select(
            F.lit(family).alias("family"),
            F.greatest(F.col("pro_votes"), F.col("anti_votes")).alias("_v"),
        )

    return (
        peak(party_bins, "partidos")
        .unionByName(peak(member_bins, "deputados"))
        .unionByName(peak(chamber_bins, "todos"))
        .groupBy("family")
        .agg(F.max("_v").cast("long").alias("max_votes"))
    )


def chart_maxima(votes: DataFrame, terms: DataFrame, months: Sequence[int] = (1, 3, 12)) -> DataFrame:
    """Chart-scale maxima straight from rated votes.

    Party and member maxima span every frequency in ``months``; the
    chamber's uses monthly bins.  All of them come from one grouping-sets
    aggregate of monthly bins, so no series has to be widened or filled.
    """
    monthly = monthly_family_counts(votes, terms)

    def stacked(family: str) -> DataFrame:
        parts = [bin_peaks(monthly, family, m) for m in months]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    return series_maxima(stacked("partidos"), stacked("deputados"), bin_peaks(monthly, "todos", 1))
