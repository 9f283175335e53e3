"""Results of roll calls and how members stand to their own party's line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plenaria.operators.cleaning import FREE_VOTE, columns_of_distinct, dedupe_votes, drop_non_votes, drop_unidentified
from plenaria.schemas import VOTE_COLUMNS

ROLL_CALL = ["roll_call_id", "bill_type", "bill_number", "bill_year"]
NO_PARTY = "Sem Partido"


def roll_call_results(ballots: DataFrame) -> DataFrame:
    """Votes for, against and others per roll call, and the margin of the government's side.

    ``margin`` is NULL unless the guidance is ``Sim`` or ``Não``;
    ``government_won`` is NULL without a margin and on a draw.  One id may
    stand for two bills, which count apart.
    """
    votes = drop_non_votes(columns_of_distinct(ballots, [*ROLL_CALL, "vote_date", "guidance", "vote"]))
    counts = votes.groupBy(*ROLL_CALL, "vote_date", "guidance").agg(
        F.count_if(F.col("vote") == "Sim").alias("yes_votes"),
        F.count_if(F.col("vote") == "Não").alias("no_votes"),
        F.count_if(~F.coalesce(F.col("vote").isin("Sim", "Não"), F.lit(False))).alias("other_votes"),
    )
    lead = F.col("yes_votes") - F.col("no_votes")
    margin = F.when(F.col("guidance") == "Sim", lead).when(F.col("guidance") == "Não", -lead)
    won = F.when(margin > 0, True).when(margin < 0, False)
    return counts.withColumn("margin", margin).withColumn("government_won", won)


def party_line_loyalty(ballots: DataFrame) -> DataFrame:
    """Share of each member's votes in a term that equal the vote most of their party cast.

    Where a party's most frequent votes tie there is no line, and its votes in
    that roll call do not count.  Members without a party are left out.
    """
    votes = drop_non_votes(dedupe_votes(ballots)).where(F.col("term").isNotNull())
    votes = votes.where(~F.col("party").eqNullSafe(NO_PARTY))
    # A party's votes in one roll call.
    party = Window.partitionBy(*ROLL_CALL, "party")
    counted = votes.withColumn("alike", F.count("*").over(Window.partitionBy(*ROLL_CALL, "party", "vote")))
    top = counted.withColumn("top", F.max("alike").over(party))
    most = F.when(F.col("alike") == F.col("top"), F.struct("vote"))
    lines = top.withColumn("line", F.min(most).over(party)).withColumn("other", F.max(most).over(party)).where("line = other")
    rates = lines.groupBy("term", "member_id").agg(
        F.count("*").alias("counted_votes"), F.count_if(F.col("vote").eqNullSafe(F.col("line.vote"))).alias("line_votes")
    )
    return rates.withColumn("loyalty", F.col("line_votes") / F.col("counted_votes"))


def party_guidance_followed(ballots: DataFrame, guidance: DataFrame) -> DataFrame:
    """How often each party's members followed its own guidance, and how often that was the government's.

    ``ballots`` are vote rows with the ``bench_digest`` of their roll call;
    ``guidance`` says what each party asked for in each bench block.  Votes
    without guidance of their own party are left out, and rows that arrive
    again count once.  ``with_government`` counts the guided roll calls in
    which both said the same.
    """
    votes = drop_non_votes(drop_unidentified(ballots)).where(F.col("term").isNotNull())
    led = votes.join(guidance, ["bench_digest", "party"]).select(*VOTE_COLUMNS, "party_guidance").distinct()
    guided = ~F.coalesce(F.col("guidance"), F.lit("")).isin("", FREE_VOTE)
    calls = led.groupBy("term", "party", *ROLL_CALL).agg(
        F.count("*").alias("votes"),
        F.count_if(F.col("vote") == F.col("party_guidance")).alias("followed"),
        F.max(guided).alias("guided"),
        F.max(guided & (F.col("party_guidance") == F.col("guidance"))).alias("agreed"),
    )
    return calls.groupBy("term", "party").agg(
        F.sum("votes").alias("votes"),
        F.sum("followed").alias("followed"),
        F.count_if("guided").alias("roll_calls"),
        F.count_if("agreed").alias("with_government"),
    )
