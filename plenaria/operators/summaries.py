"""Summaries built on scorecards and series: history, directories, lookup,
histograms, chart orderings and classifications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.dates import earliest_of, latest_of
from plenaria.functions.rounding import js_whole_percent, rate, rate_hundredths
from plenaria.session import bounded_broadcast

ALL_TIME_LABEL = "historico"
HISTOGRAM_BINS = 101  # support rates 0.00, 0.01, ..., 1.00


def historical_support(votes: DataFrame) -> DataFrame:
    """Pooled support per term, plus the all-time rate labelled ``historico``.

    Rates are pooled over votes, never averaged over terms.  Rows without a
    term are already excluded from ``votes``.
    """
    return (
        votes.rollup("term")
        .agg(
            F.count_if(F.col("is_pro")).alias("pro_votes"),
            F.count(F.lit(1)).alias("total_votes"),
            F.grouping("term").alias("_all"),
        )
        .select(
            F.when(F.col("_all") == 1, F.lit(ALL_TIME_LABEL)).otherwise(F.col("term")).alias("term"),
            rate("pro_votes", "total_votes").alias("pro_pct"),
            "pro_votes",
            "total_votes",
        )
    )


def compare_with_history(history: DataFrame) -> DataFrame:
    """Mark each term above, equal to or below the all-time rate in whole percent."""
    whole = rate_hundredths("pro_votes", "total_votes").cast("int")
    # The all-time rate is a single value: a scalar subquery computed once.
    all_pct = history.where(F.col("term") == ALL_TIME_LABEL).select(whole).scalar()
    terms = history.where(F.col("term") != ALL_TIME_LABEL).select(
        "term", whole.alias("term_pct"), all_pct.alias("all_pct")
    )
    return terms.select(
        "term",
        "term_pct",
        "all_pct",
        F.when(F.col("term_pct") > F.col("all_pct"), "above")
        .when(F.col("term_pct") == F.col("all_pct"), "equal")
        .otherwise("below")
        .alias("comparison"),
    )


def party_directory(ballots: DataFrame) -> DataFrame:
    """Distinct parties of all votes as search entries; id and name are the party."""
    return (
        ballots.where(F.col("party").isNotNull())
        .select("party")
        .distinct()
        .select(F.col("party").alias("id"), F.col("party").alias("name"))
    )


def member_directory(ballots: DataFrame) -> DataFrame:
    """Latest record of each member over all votes, labelled ``name | party - state``."""
    latest = (
        ballots.where(F.col("member_id").isNotNull() & (F.col("member_id") != ""))
        .groupBy("member_id")
        .agg(latest_of(F.struct("member_name", "party", "state")).alias("_l"))
    )
    return latest.select(
        F.col("member_id").alias("id"),
        F.concat_ws(
            "", F.col("_l.member_name"), F.lit(" | "), F.col("_l.party"), F.lit(" - "), F.col("_l.state")
        ).alias("name"),
    )


def entity_lookup(ballots: DataFrame) -> DataFrame:
    """Lookup entries keyed by kind and id.

    Members carry their latest name, party and state; parties carry the
    description of their earliest row.
    """
    members = (
        ballots.where(F.col("member_id").isNotNull() & (F.col("member_id") != ""))
        .groupBy("member_id")
        .agg(latest_of(F.struct("member_name", "party", "state")).alias("_l"))
        .select(
            F.lit("member").alias("kind"),
            F.col("member_id").alias("id"),
            F.col("_l.member_name").alias("name"),
            F.col("_l.party").alias("party"),
            F.col("_l.state").alias("state"),
            F.lit(None).cast("string").alias("description"),
        )
    )
    parties = (
        ballots.where(F.col("party").isNotNull())
        .groupBy("party")
        .agg(earliest_of(F.struct("party_description")).alias("_e"))
        .select(
            F.lit("party").alias("kind"),
            F.col("party").alias("id"),
            F.col("party").alias("name"),
            F.col("party"),
            F.lit(None).cast("string").alias("state"),
            F.col("_e.party_description").alias("description"),
        )
    )
    return members.unionByName(parties)


def select_party_panels(party_scorecard: DataFrame, panels: DataFrame) -> DataFrame:
    """Scorecards of each term's featured parties (a ``term, party`` table)."""
    featured = bounded_broadcast(panels.select("term", "party").distinct())
    return party_scorecard.join(featured, ["term", "party"], "left_semi")


def _bin_counts(scorecard: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group, a map from each occupied bin to its members; it has at most 101 entries."""
    counts = scorecard.groupBy(*keys, rate_hundredths("pro_votes", "total_votes").cast("int").alias("hundredths")).agg(
        F.count(F.lit(1)).alias("members")
    )
    return counts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("hundredths", "members"))).alias("_bins"))


def _all_bins(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group and bin; bins that the map lacks hold no members."""
    spread = groups.withColumn("hundredths", F.explode(F.sequence(F.lit(0), F.lit(HISTOGRAM_BINS - 1))))
    members = F.coalesce(F.try_element_at("_bins", F.col("hundredths")), F.lit(0).cast("long"))
    return spread.select(*keys, "hundredths", members.alias("members"))


def support_histogram(scorecard: DataFrame) -> DataFrame:
    """Members of each term in 101 bins of rounded support; empty bins kept."""
    return _all_bins(_bin_counts(scorecard, ["term"]), ["term"])


def party_histograms(panel_scorecards: DataFrame, panels: DataFrame) -> DataFrame:
    """The support histogram of each featured party in each term.

    Featured parties without votes still get their 101 zero bins.
    """
    keys = ["term", "party"]
    return _all_bins(panels.select(*keys).distinct().join(_bin_counts(panel_scorecards, keys), keys, "left"), keys)


def participation_weight(scorecard: DataFrame, view: Sequence[str] = ("term",)) -> DataFrame:
    """A member's votes divided by the most votes of any member in the same view.

    The scorecard is read twice, so pass a stored one when it is costly to build.
    """
    busiest = scorecard.groupBy(*view).agg(F.max("total_votes").alias("_most"))
    return scorecard.join(busiest, list(view)).select(
        *view, "member_id", "total_votes", (F.col("total_votes") / F.col("_most")).alias("weight")
    )


def histogram_stack_order(scorecard: DataFrame, keys: Sequence[str] = ("term",)) -> DataFrame:
    """Rank members inside each histogram bin by votes cast, most first; ties by id."""
    hundredths = rate_hundredths("pro_votes", "total_votes").cast("int")
    w = Window.partitionBy(*keys, "hundredths").orderBy(F.desc("total_votes"), F.asc("member_id"))
    return (
        scorecard.withColumn("hundredths", hundredths)
        .withColumn("position", F.row_number().over(w))
        .select(*keys, "member_id", "hundredths", "position")
    )


def classify_stance(scorecard: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Ally when the rounded support is at least ``threshold``, else opposition.

    ``side_votes`` counts the votes on the member's side; support and
    attendance are whole percentages.
    """
    cut = int(round(threshold * 100))
    h = rate_hundredths("pro_votes", "total_votes")
    ally = h >= cut
    return scorecard.select(
        "term",
        "member_id",
        F.when(ally, "ally").otherwise("opposition").alias("stance"),
        F.when(ally, F.col("pro_votes")).otherwise(F.col("anti_votes")).alias("side_votes"),
        h.cast("int").alias("support_pct"),
        rate_hundredths("total_votes", "scope_roll_calls").cast("int").alias("attendance_pct"),
    )


def entity_timeline(series: DataFrame, terms: DataFrame, keys: Sequence[str] = ("party",)) -> DataFrame:
    """Each entity's bins newest first, grouped by term newest first."""
    starts = bounded_broadcast(terms.select("term", "start_date"))
    by_term = Window.partitionBy(*keys).orderBy(F.desc("start_date"))
    by_bin = Window.partitionBy(*keys, "term").orderBy(F.desc("bin_start"))
    return (
        series.select(*keys, "term", "bin_start")
        .join(starts, "term")
        .select(
            *keys,
            "term",
            "bin_start",
            F.dense_rank().over(by_term).alias("term_rank"),
            F.row_number().over(by_bin).alias("bin_rank"),
        )
    )


def entity_term_totals(series: DataFrame, keys: Sequence[str] = ("party",)) -> DataFrame:
    """Sum a series to votes per entity and term, with a chart-style whole percent."""
    return (
        series.groupBy(*keys, "term")
        .agg(
            F.sum("pro_votes").cast("long").alias("pro_votes"),
            F.sum("anti_votes").cast("long").alias("anti_votes"),
            F.sum("total_votes").cast("long").alias("total_votes"),
        )
        .withColumn("pct", js_whole_percent("pro_votes", "total_votes"))
    )
