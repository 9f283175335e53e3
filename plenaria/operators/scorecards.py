"""Per-member support scorecards and related per-term aggregates.

Every aggregate here is one ``groupBy`` over the whole table, computed for
all members at once; nothing loops over members on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.dates import ballot_order, earliest_of, latest_of
from plenaria.functions.rounding import complement_rate, rate


def _support_measures(total: str = "total_votes", pro: str = "pro_votes") -> list:
    return [
        rate(pro, total).alias("pro_pct"),
        complement_rate(pro, total).alias("anti_pct"),
    ]


def _vote_counts() -> list:
    return [
        F.count(F.lit(1)).alias("total_votes"),
        F.count_if(F.col("is_pro")).alias("pro_votes"),
        F.count_distinct("roll_call_id").alias("roll_calls"),
    ]


def guided_roll_call_counts(votes: DataFrame) -> DataFrame:
    """Distinct guided roll calls per term (party NULL) and per term and party.

    These are the attendance denominators.  Party counts do not add up to the
    term count, because one roll call holds ballots of many parties.
    """
    return (
        votes.rollup("term", "party")
        .agg(F.count_distinct("roll_call_id").alias("roll_calls"), F.grouping_id().alias("_g"))
        .where(F.col("term").isNotNull() & (F.col("_g") < 3))
        .select("term", "party", "roll_calls")
    )


def latest_member_attributes(votes: DataFrame, keys: tuple[str, ...] = ("term", "member_id")) -> DataFrame:
    """Name, party and state of each member's latest vote within ``keys``.

    The three attributes come from one row (a single ``max_by`` over a
    struct), ordered by day, time of day and roll-call id.
    """
    latest = latest_of(F.struct("member_name", "party", "state")).alias("_latest")
    return votes.groupBy(*keys).agg(latest).select(
        *keys, "_latest.member_name", "_latest.party", "_latest.state"
    )


def member_scorecard(votes: DataFrame, guided: DataFrame | None = None) -> DataFrame:
    """Support, vote counts and attendance of every member in every term.

    ``votes`` are rated votes (see ``rated_votes``).  Attendance divides the
    member's votes by the term's distinct guided roll calls.  Those are counted
    in ``guided``, which may hold the same votes with repeats, so that they need
    not be compared for it.
    """
    per_member = votes.groupBy("term", "member_id").agg(
        *_vote_counts(),
        latest_of(F.struct("member_name", "party", "state")).alias("_latest"),
    )
    scope = (votes if guided is None else guided).groupBy("term").agg(F.count_distinct("roll_call_id").alias("scope_roll_calls"))
    return scorecard_of_counts(per_member, scope)


def scorecard_of_counts(per_member: DataFrame, scope: DataFrame) -> DataFrame:
    """The scorecard of members whose votes are counted, with the roll calls of each term.

    ``per_member`` holds ``total_votes``, ``pro_votes``, ``roll_calls`` and the
    member's latest name, party and state as the struct ``_latest``.
    """
    return per_member.join(scope, "term").select(
        "term",
        "member_id",
        "_latest.member_name",
        "_latest.party",
        "_latest.state",
        *_support_measures(),
        "pro_votes",
        (F.col("total_votes") - F.col("pro_votes")).alias("anti_votes"),
        "total_votes",
        "roll_calls",
        "scope_roll_calls",
        rate("total_votes", "scope_roll_calls").alias("attendance"),
    )


def scorecard_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Members whose support, votes or attendance differ between two scorecards, or who are new.

    Old values are NULL for new members.  Members that only the old scorecard has are left out.
    """
    measures = {"pro_pct": "pro_pct", "votes": "total_votes", "attendance": "attendance"}
    before = old.select("term", "member_id", *[F.col(column).alias(f"old_{name}") for name, column in measures.items()])
    after = new.select("term", "member_id", "member_name", "party", *[F.col(column).alias(f"new_{name}") for name, column in measures.items()])
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in measures]
    changed = after.join(before, ["term", "member_id"], "left").where(~(same[0] & same[1] & same[2]))
    pairs = [f"{when}_{name}" for name in measures for when in ("old", "new")]
    return changed.select("term", "member_id", "member_name", "party", *pairs)


def party_member_scorecard(votes: DataFrame, guided: DataFrame | None = None) -> DataFrame:
    """Member scorecards inside each party.

    A member who switched party appears under each party with the votes cast
    there.  The attendance denominator is the roll calls in which that party
    cast a ballot in the term, counted in ``guided`` as in :func:`member_scorecard`.
    """
    per_member = votes.groupBy("term", "party", "member_id").agg(
        *_vote_counts(),
        latest_of(F.struct("member_name", "state")).alias("_latest"),
    )
    scope = (votes if guided is None else guided).groupBy("term", "party").agg(
        F.count_distinct("roll_call_id").alias("scope_roll_calls")
    )
    return per_member.join(scope, ["term", "party"]).select(
        "term",
        "party",
        "member_id",
        "_latest.member_name",
        "_latest.state",
        *_support_measures(),
        "pro_votes",
        (F.col("total_votes") - F.col("pro_votes")).alias("anti_votes"),
        "total_votes",
        "roll_calls",
        "scope_roll_calls",
        rate("total_votes", "scope_roll_calls").alias("attendance"),
    )


def duplicate_ballot_audit(distinct_votes: DataFrame) -> DataFrame:
    """Members with two or more distinct ballot rows in one roll call.

    Exact repeats are removed before counting; an empty result means the
    table has one ballot per member per roll call.
    """
    return (
        distinct_votes.groupBy("member_id", "roll_call_id")
        .agg(F.count(F.lit(1)).alias("ballots"))
        .where(F.col("ballots") > 1)
    )


def party_switchers(votes: DataFrame) -> DataFrame:
    """Member-terms whose votes carry more than one party.

    ``parties`` lists the distinct parties ordered by each one's first vote;
    ``switches`` counts party changes between consecutive votes.  Switchers
    are found first with an aggregate, so only their votes are ordered; the
    window holds one member-term, at most one row per roll call of the term.
    The list of switchers has at most a row per seat and term, so every task
    gets it and the votes of all others drop where they are read.
    """
    keyed = votes.select(
        "term",
        "member_id",
        "party",
        "vote_date",
        "roll_call_id",
        ballot_order().alias("_order"),
        ballot_order().getField("m").alias("_minutes"),
    )
    switchers = (
        keyed.groupBy("term", "member_id")
        .agg(F.count_distinct("party").alias("_n"))
        .where(F.col("_n") > 1)
        .select("term", "member_id")
    )
    w = Window.partitionBy("term", "member_id").orderBy(
        "vote_date", "_minutes", "roll_call_id", "party"
    )
    ordered = keyed.join(F.broadcast(switchers), ["term", "member_id"], "left_semi").withColumn(
        "_prev", F.lag("party").over(w)
    )
    first_seen = ordered.groupBy("term", "member_id", "party").agg(
        F.min("_order").alias("_first")
    )
    party_list = first_seen.groupBy("term", "member_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("_first").alias("o"), F.col("party").alias("p")))),
            lambda s: s.getField("p"),
        ).alias("parties")
    )
    summary = ordered.groupBy("term", "member_id").agg(
        earliest_of(F.col("party"), F.col("_order")).alias("first_party"),
        latest_of(F.col("party"), F.col("_order")).alias("last_party"),
        F.count_if(
            F.col("_prev").isNotNull() & ~F.col("party").eqNullSafe(F.col("_prev"))
        ).alias("switches"),
    )
    return summary.join(party_list, ["term", "member_id"]).select(
        "term", "member_id", "parties", "first_party", "last_party", "switches"
    )
