"""The chamber at work: sittings, seats and turnout, and the weight of parties."""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.dates import minutes_of_day
from plenaria.operators.cleaning import drop_non_votes, drop_unidentified
from plenaria.operators.rollcalls import NO_PARTY, ROLL_CALL


def sittings(ballots: DataFrame, most_minutes: int = 180) -> DataFrame:
    """Group roll calls into sittings and count the members who came and who voted to the end.

    A sitting goes on while the next roll call comes at most ``most_minutes``
    after the one before, also past midnight.  Only the different times of roll
    calls, at most one for each minute of the calendar, are put in one order.
    """
    midnight = F.col("vote_date").cast("timestamp_ntz")
    time = (midnight + F.make_dt_interval(mins=minutes_of_day("vote_time"))).alias("time")
    called = ballots.select(*ROLL_CALL, "vote_date", "vote_time", time)
    gap = f"{most_minutes * 60 + 30} seconds"
    groups = called.select("time").distinct().groupBy(F.session_window("time", gap)).agg(F.collect_list("time").alias("times"))
    times = groups.select(F.array_min("times").alias("sitting_start"), F.array_max("times").alias("sitting_end"), F.explode("times").alias("time"))
    held = called.distinct().join(times, "time").groupBy("sitting_start", "sitting_end").agg(F.count("*").alias("roll_calls"))
    cast = drop_non_votes(drop_unidentified(ballots)).select("member_id", *ROLL_CALL, "vote_date", "vote_time", time).distinct()
    cast = cast.join(times.select("time", "sitting_start"), "time").groupBy("sitting_start", "member_id").agg(F.count("*").alias("votes"))
    stayed = F.count_if(F.col("votes") == F.col("roll_calls")).alias("stayed")
    came = cast.join(held, "sitting_start").groupBy("sitting_start").agg(F.count("*").alias("members"), stayed)
    return held.join(came, "sitting_start", "left").select(
        "sitting_start", "sitting_end", "roll_calls", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("members", "stayed")]
    )


def party_turnout(ballots: DataFrame) -> DataFrame:
    """Seats, votes and absences of every party in every roll call of a term.

    A member holds a seat from their first to their last vote in a term, and
    belongs to the party of their latest vote up to the end of the day.

    Seats are never looked up by ranges of days: each spell of a member in a
    party adds one on its first day and takes one away after its last, and a
    running sum over the days of a term gives the seats of each party.

    Votes are dealt by day, once: a member's party on a day and the roll calls
    that they voted in come from the same rows.
    """
    votes = drop_non_votes(drop_unidentified(ballots)).where("term is not null")
    dealt = votes.select("vote_date", "term", "vote_time", *ROLL_CALL, "party", "member_id").repartition("vote_date")
    order = F.struct("vote_date", minutes_of_day("vote_time").alias("minutes"), "roll_call_id", "party")
    cast = F.collect_set(F.struct(*ROLL_CALL)).alias("cast")
    days = dealt.groupBy("term", "member_id", "vote_date").agg(F.max(order).getField("party").alias("party"), cast)
    member = Window.partitionBy("term", "member_id").orderBy("vote_date")
    before, after = F.lag("party").over(member), F.lead("vote_date").over(member)
    known = days.drop("cast").withColumns({"first": F.lag("vote_date").over(member).isNull() | ~before.eqNullSafe(F.col("party")), "next": after})
    # A party ends on the first day of the next one, or after the member's last day.
    entries = known.where("first").select("term", "vote_date", "party", F.lit(1).alias("step"))
    left = known.withColumn("to", F.lead("party").over(member)).where("next is null or not (to <=> party)")
    exits = left.select("term", F.coalesce("next", F.date_add("vote_date", 1)).alias("vote_date"), "party", F.lit(-1).alias("step"))
    steps = entries.union(exits).groupBy("term", "party", "vote_date").agg(F.sum("step").alias("step"))
    called = votes.select("term", "vote_date", *ROLL_CALL).distinct()
    parties = F.collect_set("party").alias("parties")
    asked = called.select("term", "vote_date").distinct().join(steps.groupBy("term").agg(parties), "term")
    asked = asked.select("term", F.explode("parties").alias("party"), "vote_date", F.lit(0).cast("long").alias("step"))
    daily = steps.union(asked.select("term", "party", "vote_date", "step")).groupBy("term", "party", "vote_date").agg(F.sum("step").alias("step"))
    seats = F.sum("step").over(Window.partitionBy("term", "party").orderBy("vote_date")).alias("seats")
    held = daily.select("term", "party", "vote_date", seats).where("seats > 0")
    voted = days.select("term", "vote_date", "party", F.inline("cast"))
    voted = voted.groupBy("term", "vote_date", *ROLL_CALL, "party").agg(F.count("*").alias("voted"))
    rows = called.join(held, ["term", "vote_date"]).join(voted, ["term", "vote_date", *ROLL_CALL, "party"], "left")
    rows = rows.withColumn("voted", F.coalesce("voted", F.lit(0)).cast("long"))
    return rows.select("term", "vote_date", *ROLL_CALL, "party", "seats", "voted", F.greatest(F.col("seats") - F.col("voted"), F.lit(0)).alias("absent"))


def tipping_shares(seats: list[int]) -> list[Fraction]:
    """For each player, the share of all coalitions of the others that win only once the player joins.

    The coalitions of each size are the coefficients of a product with one
    factor per player, so they are counted without listing them.
    """
    whole = sum(seats)
    ways = [1] + [0] * whole
    for size in seats:
        ways = [ways[k] + (ways[k - size] if k >= size else 0) for k in range(whole + 1)]
    shares = {}
    for size in set(seats):
        # Dividing by the player's own factor leaves the coalitions of the others.
        others: list[int] = []
        for k in range(whole + 1):
            others.append(ways[k] - (others[k - size] if k >= size else 0))
        tips = sum(others[k] for k in range(whole + 1) if 2 * k <= whole < 2 * (k + size))
        shares[size] = Fraction(tips, 2 ** (len(seats) - 1))
    return [shares[size] for size in seats]


def voting_power(latest: DataFrame) -> DataFrame:
    """How often each party tips the balance of a term, of all coalitions that could form.

    ``latest`` has each member's party per term.  A party is one player with
    its members' seats; members without a party play alone and get no row.
    """
    parties = latest.groupBy("term", "party").agg(F.count("*").alias("seats"))

    def weigh(table: pa.Table) -> pa.Table:
        rows = [(party, seats) for party, seats in zip(table.column("party").to_pylist(), table.column("seats").to_pylist())]
        named, alone = [row for row in rows if row[0] != NO_PARTY], sum(seats for party, seats in rows if party == NO_PARTY)
        shares = tipping_shares([seats for _, seats in named] + [1] * alone)
        total = sum(shares)
        columns = {
            "term": pa.array([table.column("term")[0].as_py()] * len(named), pa.string()),
            "party": pa.array([party for party, _ in named], pa.string()),
            "seats": pa.array([seats for _, seats in named], pa.int64()),
            "power": pa.array([float(share) for share in shares[: len(named)]], pa.float64()),
            "power_share": pa.array([float(share / total) for share in shares[: len(named)]], pa.float64()),
        }
        return pa.table(columns)

    return parties.groupBy("term").applyInArrow(weigh, "term string, party string, seats long, power double, power_share double")
