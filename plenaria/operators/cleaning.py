"""Row filters and flags over the vote table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.schemas import VOTE_COLUMNS
from plenaria.session import fresh_dir

# Ballot codes that are not votes: absent and the chair's abstention by rule.
NON_VOTE_CODES = ("-", "Art. 17")
# Guidance meaning the government left the vote free.
FREE_VOTE = "Liberado"
# The vote table's columns, those that all ballots of a roll call share first and names last.
SHARED_FIRST = [
    "roll_call_id", "vote_date", "vote_time", "term", "bill_type", "bill_number", "bill_year", "guidance",
    "vote", "state", "member_id", "party", "party_description", "member_name",
]
# The same columns, those that all votes of a member in a term share first.
MEMBER_FIRST = [
    "term", "member_id", "member_name", "state", "party", "party_description",
    "guidance", "vote", "bill_type", "bill_year", "bill_number", "vote_date", "vote_time", "roll_call_id",
]
# Where all votes of a member in a term travel together.
BY_MEMBER = ("term", "member_id")
# Rows that a task compares at a time; it needs about 1 KB of memory for each.
ROWS_PER_PART = 150_000
# Hashes of repeated rows that every task may hold, with some 32 bytes for each.
MOST_REPEATED = 4_000_000


def parts_of(votes: DataFrame) -> int:
    """How many parts a vote table is dealt into, so that the memory of a task does not grow with the table."""
    return max(1, math.ceil(votes.count() / ROWS_PER_PART))


def dedupe_votes(votes: DataFrame, by: Sequence[str] = ("roll_call_id",), parts: int | None = None) -> DataFrame:
    """Drop rows equal in all fourteen columns (NULL equals NULL).

    Two different ballots of one member in one roll call both survive, so the
    duplicate audit can still see them.

    Rows are dealt by roll call: ballots of one roll call travel together, with
    the columns that they share in front, so that they compress well.  Later
    counts per roll call find them in place.  With ``BY_MEMBER`` they are dealt
    by member and term, for results per member.  A large table gets more
    ``parts``, so that no task has to move rows to disk.
    """
    parts = parts or parts_of(votes)
    rows = votes.select(*(MEMBER_FIRST if "member_id" in by else SHARED_FIRST))
    # Few rows are left to Spark, which may put small parts together.
    dealt = rows.repartition(parts, *by) if parts > 1 else rows.repartition(*by)
    return dealt.dropDuplicates().select(*VOTE_COLUMNS)


def without_repeats(votes: DataFrame, parts: int | None = None) -> DataFrame:
    """Drop rows equal in all fourteen columns, as :func:`dedupe_votes`, but leave the others where they are.

    Of a large table only a hash of each row moves.  It tells which rows may
    have an equal one, and those alone are compared in full.  Where most rows
    are repeated, all are.
    """
    parts = parts or parts_of(votes)
    if parts == 1:
        return dedupe_votes(votes, parts=parts)
    spark = votes.sparkSession
    hashed = votes.select(*VOTE_COLUMNS, F.xxhash64(*VOTE_COLUMNS).alias("_hash"))
    folder = fresh_dir(spark, "repeated-votes")
    counts = hashed.select("_hash").repartition(parts, "_hash").groupBy("_hash").agg(F.count("*").alias("_rows"))
    counts.where("_rows > 1").select("_hash").write.parquet(folder)
    repeated = spark.read.schema("_hash long").parquet(folder)
    if repeated.count() > MOST_REPEATED:
        return dedupe_votes(votes, parts=parts)
    alone = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*VOTE_COLUMNS)
    return alone.unionByName(hashed.join(F.broadcast(repeated), "_hash", "left_semi").select(*VOTE_COLUMNS).distinct())


def columns_of_distinct(votes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Some columns of a vote table without repeated rows, dealt by roll call as in :func:`dedupe_votes`.

    The other columns do not travel, so tasks that send rows need not move them to disk.
    """
    parts = parts_of(votes)
    found = without_repeats(votes, parts).select(*columns)
    return found.repartition(parts, "roll_call_id") if parts > 1 else found


def drop_unidentified(votes: DataFrame) -> DataFrame:
    """Drop ballots with a NULL or empty member id (for instance senators)."""
    return votes.where(F.col("member_id").isNotNull() & (F.col("member_id") != ""))


def drop_non_votes(
    votes: DataFrame, keep_all: bool = False, codes: Iterable[str] = NON_VOTE_CODES
) -> DataFrame:
    """Drop absent and chair codes unless ``keep_all``.

    Abstention, obstruction and any other code stay, and a NULL vote stays.
    """
    if keep_all:
        return votes
    codes = list(codes)
    return votes.where(F.col("vote").isNull() | ~F.col("vote").isin(codes))


def guided_votes(votes: DataFrame) -> DataFrame:
    """Keep roll calls with guidance: anything but ``Liberado``, blank and NULL included."""
    return votes.where(~F.col("guidance").eqNullSafe(F.lit(FREE_VOTE)))


def flag_alignment(votes: DataFrame) -> DataFrame:
    """Add ``is_pro``: the vote equals the guidance exactly; anything else is against."""
    return votes.withColumn(
        "is_pro", F.coalesce(F.col("vote") == F.col("guidance"), F.lit(False))
    )


def rated_votes(ballots: DataFrame, by: Sequence[str] = ("roll_call_id",)) -> DataFrame:
    """The votes every rate is computed from.

    Distinct rows of the vote table with a term and guidance, flagged for
    alignment.  Filters on plain columns are pushed below the distinct and
    into the Parquet scan by the optimizer.  ``by`` is as in :func:`dedupe_votes`.
    """
    return rated_of_distinct(dedupe_votes(ballots, by))


def rated_of_distinct(votes: DataFrame) -> DataFrame:
    """The rated votes of a vote table without repeated rows."""
    return flag_alignment(guided_votes(votes.where(F.col("term").isNotNull())))


def select_scope(
    votes: DataFrame,
    terms: DataFrame,
    term: str | None = None,
    party: str | None = None,
    member_id: str | None = None,
) -> DataFrame:
    """Restrict votes to a term, a party and/or a member.

    ``party='todos'`` in any case means every party.  An unknown term or the
    member ``todos`` raise ``ValueError``; a valid scope without rows gives an
    empty frame.
    """
    out = votes
    if term is not None:
        known = terms.where(F.col("term") == F.lit(term)).limit(1).count()
        if known == 0:
            raise ValueError(f"unknown term: {term!r}")
        out = out.where(F.col("term") == F.lit(term))
    if party is not None and party.lower() != "todos":
        out = out.where(F.col("party") == F.lit(party))
    if member_id is not None:
        if member_id.lower() == "todos":
            raise ValueError("member_id 'todos' is not a member; leave it out for all members")
        out = out.where(F.col("member_id") == F.lit(member_id))
    return out
