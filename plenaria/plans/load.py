"""Full load: landed documents plus manual sessions into the clean vote table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.operators.backfill import append_manual_sessions, backfill_rows
from plenaria.operators.cleaning import drop_non_votes, drop_unidentified
from plenaria.operators.dimensions import assign_term, canonicalize_party, check_terms, describe_party
from plenaria.operators.ingest import explode_ballots, link_bill_documents, roll_calls_in_listing_year
from plenaria.operators.rollcalls import ROLL_CALL
from plenaria.schemas import VOTE_COLUMNS
from plenaria.session import fresh_dir
from plenaria.sources.votetable import read_vote_table, write_vote_table


@dataclass
class Dimensions:
    """The small input tables that make the engine fit any legislature."""

    terms: DataFrame
    aliases: DataFrame
    descriptions: DataFrame


@dataclass
class LoadResult:
    votes: DataFrame
    skipped_bills: DataFrame


def _latest_versions(roll_calls: DataFrame) -> DataFrame:
    """Each roll call only as the latest fetched document with it has it; of documents fetched at once, all."""
    latest = roll_calls.groupBy(*ROLL_CALL).agg(F.max("fetched_at").alias("latest")).alias("latest")
    same = [F.col(f"found.{name}").eqNullSafe(F.col(f"latest.{name}")) for name in ROLL_CALL]
    return roll_calls.alias("found").join(latest, [*same, F.col("found.fetched_at") == F.col("latest.latest")], "left_semi")


def document_ballots(
    listings: DataFrame,
    details: DataFrame,
    documents: DataFrame,
    dims: Dimensions,
    latest_only: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Ballots of the listed bills' roll calls, normalised but not yet cleaned.

    ``extra`` names columns of the roll calls to keep beside those of the vote table.
    """
    found = roll_calls_in_listing_year(listings, details, documents)
    # One landed document may hold a large share of all roll calls.
    rc = (_latest_versions(found) if latest_only else found).repartition("roll_call_id")
    ballots = explode_ballots(rc).withColumnRenamed("party_raw", "party")
    ballots = canonicalize_party(ballots, dims.aliases)
    ballots = describe_party(ballots, dims.descriptions)
    ballots = assign_term(ballots, dims.terms)
    return ballots.select(*VOTE_COLUMNS, *extra)


def build_vote_table(
    listings: DataFrame,
    details: DataFrame,
    documents: DataFrame,
    dims: Dimensions,
    keep_all: bool = False,
    latest_only: bool = False,
) -> LoadResult:
    """The clean vote table of the landed documents, with the bills that had none.

    ``listings`` are already restricted to the requested years.  Ballots
    without a member id drop, and absent or chair codes drop unless
    ``keep_all``; the result has no two equal rows.  With ``latest_only`` a
    roll call that the source corrected counts as last fetched.
    """
    raw = document_ballots(listings, details, documents, dims, latest_only)
    votes = drop_non_votes(drop_unidentified(raw), keep_all=keep_all).dropDuplicates()
    _, skipped = link_bill_documents(listings, details, documents)
    return LoadResult(votes=votes, skipped_bills=skipped)


def full_load(
    listings: DataFrame,
    details: DataFrame,
    documents: DataFrame,
    manual_tagged: DataFrame,
    sessions: DataFrame,
    overrides: DataFrame,
    name_source: DataFrame | None,
    dims: Dimensions,
    output: str | None = None,
    keep_all: bool = False,
) -> LoadResult:
    """Documents plus manual sessions, optionally written partitioned by term.

    Manual names resolve against ``name_source`` (the stored ballots) or, on a
    first install without stored ballots, against the document rows.
    Overlapping terms and unresolved names fail the job before the table is
    written.  The skipped-bill report is written beside the
    table as ``_skipped_bills``.
    """
    check_terms(dims.terms)
    docs = build_vote_table(listings, details, documents, dims, keep_all=keep_all)
    if name_source is None:
        folder = fresh_dir(listings.sparkSession, "document-votes")
        write_vote_table(docs.votes, folder)
        name_source = read_vote_table(listings.sparkSession, folder)
        docs = LoadResult(votes=name_source, skipped_bills=docs.skipped_bills)
    manual = backfill_rows(
        manual_tagged, sessions, name_source, overrides, dims.aliases, dims.descriptions
    )
    votes = append_manual_sessions(docs.votes, manual)
    if output is not None:
        write_vote_table(votes, output)
        docs.skipped_bills.write.mode("errorifexists").parquet(output.rstrip("/") + "_skipped_bills")
    return LoadResult(votes=votes, skipped_bills=docs.skipped_bills)


def load_documents(
    listings: DataFrame, details: DataFrame, documents: DataFrame, dims: Dimensions, output: str
) -> LoadResult:
    """Write the vote table of the landed documents alone, and the bills without one beside it.

    Overlapping terms fail the job before anything is written.
    """
    check_terms(dims.terms)
    built = build_vote_table(listings, details, documents, dims)
    write_vote_table(built.votes, output)
    built.skipped_bills.write.parquet(output.rstrip("/") + "_skipped_bills")
    return built


def listing_years(listings: DataFrame, start_year: int, end_year: int) -> DataFrame:
    return listings.where(F.col("listing_year").between(start_year, end_year))
