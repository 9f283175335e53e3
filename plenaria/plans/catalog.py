"""Named jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the input
tables as Parquet (``ballots.parquet``, ``gov_terms.parquet``, ...) and
returns the job's result as a DataFrame.  Jobs that write (vote tables,
exports, refreshes) write into a fresh folder under the session's shared
work folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.functions.dates import parse_day_first
from plenaria.functions.text import ustrip
from plenaria.operators import audits, backfill, cleaning, dimensions, ingest, rollcalls, scorecards, series, summaries
from plenaria.plans import load, refresh, reports
from plenaria.session import fresh_dir, read_table, table_path
from plenaria.sources import landed, votetable
from plenaria.streaming.ingest import stream_votes
from plenaria.streaming.scorecards import read_scorecards, stream_scorecards

# Years of landed listings a full load covers, and the day a refresh runs as of.
FIRST_LISTING_YEAR = 2019
LAST_LISTING_YEAR = 2023
REFRESH_AS_OF = dt.date(2023, 3, 31)
# First year with listings of any source, and the days of a run of scheduled refreshes.
FIRST_INSTALL_YEAR = 2003
REFRESH_DAYS = (dt.date(2021, 12, 31), dt.date(2022, 6, 30), dt.date(2022, 12, 31), dt.date(2023, 3, 31))
# Example scope of the scope filter: one term, every party.
EXAMPLE_SCOPE_TERM = "Duna I"


SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def checking_sql() -> dict[str, str]:
    """DuckDB statements that state what some jobs return, keyed by job name.

    They run over the same input tables registered as views under their
    names, and tests compare each job with its statement.
    """
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _dims(spark: SparkSession, base: str) -> load.Dimensions:
    return load.Dimensions(
        terms=_t(spark, base, "gov_terms"),
        aliases=_t(spark, base, "party_aliases"),
        descriptions=_t(spark, base, "party_descriptions"),
    )


def _rated(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.rated_votes(_t(spark, base, "ballots"))


def _rated_by_member(spark: SparkSession, base: str) -> DataFrame:
    """The rated votes, with those of a member in a term in one place."""
    return cleaning.rated_votes(_t(spark, base, "ballots"), cleaning.BY_MEMBER)


def _guided(spark: SparkSession, base: str) -> DataFrame:
    """The rated votes with repeats."""
    return cleaning.rated_of_distinct(_t(spark, base, "ballots"))


def _listings(spark: SparkSession, base: str, start: int, end: int) -> DataFrame:
    return landed.read_bill_listings(spark, table_path(base, "bill_listings"), start, end)


def _details(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "bill_details")


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return landed.read_roll_call_documents(spark, table_path(base, "roll_call_docs"))


def _manual(spark: SparkSession, base: str, keep_all: bool = False) -> DataFrame:
    return landed.tag_manual_ballots(_t(spark, base, "manual_ballots"), keep_all=keep_all)


# --- manual sessions -------------------------------------------------------


def read_manual_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Hand-compiled ballots tagged with their session key, non-votes dropped."""
    return _manual(spark, base)


def attach_session_metadata(spark: SparkSession, base: str) -> DataFrame:
    return backfill.attach_session_metadata(_manual(spark, base), _t(spark, base, "manual_sessions"))


def resolve_member_ids(spark: SparkSession, base: str) -> DataFrame:
    attached = backfill.attach_session_metadata(_manual(spark, base), _t(spark, base, "manual_sessions"))
    return backfill.resolve_member_ids(attached, _t(spark, base, "ballots")).select(
        "session_key", "member_name", "term", "matched_id"
    )


def apply_id_overrides(spark: SparkSession, base: str) -> DataFrame:
    attached = backfill.attach_session_metadata(_manual(spark, base), _t(spark, base, "manual_sessions"))
    ballots = _t(spark, base, "ballots")
    resolved = backfill.resolve_member_ids(attached, ballots)
    return backfill.apply_id_overrides(resolved, _t(spark, base, "id_overrides"), ballots=ballots).select(
        "session_key", "member_name", "term", "member_id"
    )


def backfill_manual_sessions(spark: SparkSession, base: str) -> DataFrame:
    return backfill.backfill_rows(
        _manual(spark, base),
        _t(spark, base, "manual_sessions"),
        _t(spark, base, "ballots"),
        _t(spark, base, "id_overrides"),
        _t(spark, base, "party_aliases"),
        _t(spark, base, "party_descriptions"),
    )


def append_manual_sessions(spark: SparkSession, base: str) -> DataFrame:
    return backfill.append_manual_sessions(_t(spark, base, "ballots"), backfill_manual_sessions(spark, base))


# --- dimensions -------------------------------------------------------------


def _all_parties(spark: SparkSession, base: str) -> DataFrame:
    stored = _t(spark, base, "ballots").select("party")
    manual = _t(spark, base, "manual_ballots").select("party")
    return stored.unionByName(manual).where(F.col("party").isNotNull()).distinct()


def canonicalize_party(spark: SparkSession, base: str) -> DataFrame:
    parties = _all_parties(spark, base).withColumn("canonical", F.col("party"))
    return dimensions.canonicalize_party(parties, _t(spark, base, "party_aliases"), column="canonical")


def describe_party(spark: SparkSession, base: str) -> DataFrame:
    canonical = canonicalize_party(spark, base).select(F.col("canonical").alias("party")).distinct()
    return dimensions.describe_party(canonical, _t(spark, base, "party_descriptions"), out="description")


def assign_term(spark: SparkSession, base: str) -> DataFrame:
    dates = ingest.explode_roll_calls(_docs(spark, base)).select("vote_date").where(
        F.col("vote_date").isNotNull()
    ).distinct()
    return dimensions.assign_term(dates, _t(spark, base, "gov_terms")).select("vote_date", "term")


# --- cleaning ---------------------------------------------------------------


def dedupe_votes(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.dedupe_votes(_t(spark, base, "ballots"))


def drop_unidentified_and_non_votes(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_non_votes(cleaning.drop_unidentified(_t(spark, base, "ballots")))


def duplicate_ballot_audit(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.duplicate_ballot_audit(cleaning.columns_of_distinct(_t(spark, base, "ballots"), ["member_id", "roll_call_id"]))


def flag_alignment(spark: SparkSession, base: str) -> DataFrame:
    votes = cleaning.flag_alignment(cleaning.guided_votes(cleaning.dedupe_votes(_t(spark, base, "ballots"))))
    return votes.select("member_id", "roll_call_id", "vote", "guidance", "is_pro")


def select_scope(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.select_scope(
        _t(spark, base, "ballots"), _t(spark, base, "gov_terms"), term=EXAMPLE_SCOPE_TERM, party="todos"
    )


# --- scorecards -------------------------------------------------------------


def guided_roll_call_counts(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.guided_roll_call_counts(_rated(spark, base))


def member_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Support, counts and attendance of every member in every term (the flagship)."""
    return scorecards.member_scorecard(_rated_by_member(spark, base), _guided(spark, base))


def party_member_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.party_member_scorecard(_rated_by_member(spark, base), _guided(spark, base))


def latest_member_attributes(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.latest_member_attributes(_rated(spark, base))


def party_switchers(spark: SparkSession, base: str) -> DataFrame:
    return scorecards.party_switchers(_rated(spark, base))


# --- summaries --------------------------------------------------------------


def historical_support(spark: SparkSession, base: str) -> DataFrame:
    return summaries.historical_support(_rated(spark, base))


def compare_with_history(spark: SparkSession, base: str) -> DataFrame:
    return summaries.compare_with_history(summaries.historical_support(_rated(spark, base)))


def party_directory(spark: SparkSession, base: str) -> DataFrame:
    return summaries.party_directory(_t(spark, base, "ballots"))


def member_directory(spark: SparkSession, base: str) -> DataFrame:
    return summaries.member_directory(_t(spark, base, "ballots"))


def entity_lookup(spark: SparkSession, base: str) -> DataFrame:
    return summaries.entity_lookup(_t(spark, base, "ballots"))


def support_histogram(spark: SparkSession, base: str) -> DataFrame:
    return summaries.support_histogram(member_scorecard(spark, base))


def _panels(spark: SparkSession, base: str) -> DataFrame:
    return summaries.select_party_panels(
        party_member_scorecard(spark, base), _t(spark, base, "featured_parties")
    )


def select_party_panels(spark: SparkSession, base: str) -> DataFrame:
    return _panels(spark, base).select("term", "party", "member_id", "pro_pct", "total_votes")


def party_histograms(spark: SparkSession, base: str) -> DataFrame:
    return summaries.party_histograms(_panels(spark, base), _t(spark, base, "featured_parties"))


def participation_weight(spark: SparkSession, base: str) -> DataFrame:
    """Votes of each member relative to the term's busiest; the scorecard is stored once and read twice."""
    folder = fresh_dir(spark, "scorecard")
    member_scorecard(spark, base).select("term", "member_id", "total_votes").write.parquet(folder)
    return summaries.participation_weight(spark.read.parquet(folder))


def histogram_stack_order(spark: SparkSession, base: str) -> DataFrame:
    return summaries.histogram_stack_order(member_scorecard(spark, base))


def classify_stance(spark: SparkSession, base: str) -> DataFrame:
    return summaries.classify_stance(member_scorecard(spark, base))


def entity_timeline(spark: SparkSession, base: str) -> DataFrame:
    terms = _t(spark, base, "gov_terms")
    return summaries.entity_timeline(series.party_series(_rated(spark, base), terms, 1, True), terms)


def entity_term_totals(spark: SparkSession, base: str) -> DataFrame:
    terms = _t(spark, base, "gov_terms")
    return summaries.entity_term_totals(series.party_series(_rated(spark, base), terms, 1, True))


# --- series -----------------------------------------------------------------


def term_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Bins of 1, 3 and 12 months of every term."""
    terms = _t(spark, base, "gov_terms")
    calendars = [series.term_calendar(terms, months).withColumn("months", F.lit(months)) for months in (1, 3, 12)]
    return reduce(DataFrame.unionByName, calendars).select("months", "term", "bin_start", "bin_end")


def assign_bins(spark: SparkSession, base: str) -> DataFrame:
    binned = series.assign_bins(_rated(spark, base), _t(spark, base, "gov_terms"), 3)
    return binned.select("member_id", "roll_call_id", "term", "bin_start")


def bin_opening_affiliation(spark: SparkSession, base: str) -> DataFrame:
    binned = series.assign_bins(_rated_by_member(spark, base), _t(spark, base, "gov_terms"), 1)
    return series.bin_opening_affiliation(binned).select("member_id", "term", "bin_start", "party", "state")


def party_series_monthly(spark: SparkSession, base: str) -> DataFrame:
    return series.party_series(_rated(spark, base), _t(spark, base, "gov_terms"), 1, True)


def party_series_quarterly_raw(spark: SparkSession, base: str) -> DataFrame:
    return series.party_series(_rated(spark, base), _t(spark, base, "gov_terms"), 3, False)


def party_series_yearly_raw(spark: SparkSession, base: str) -> DataFrame:
    """Twelve-month party series with every bin of each term, neither trimmed nor filled."""
    return series.party_series(_rated(spark, base), _t(spark, base, "gov_terms"), 12, False)


def chamber_series_monthly(spark: SparkSession, base: str) -> DataFrame:
    return series.chamber_series(_rated(spark, base), _t(spark, base, "gov_terms"), 1, True)


def chamber_series_yearly_raw(spark: SparkSession, base: str) -> DataFrame:
    return series.chamber_series(_rated(spark, base), _t(spark, base, "gov_terms"), 12, False)


def member_series_monthly(spark: SparkSession, base: str) -> DataFrame:
    return series.member_series(_rated_by_member(spark, base), _t(spark, base, "gov_terms"), 1, True)


def member_series_quarterly(spark: SparkSession, base: str) -> DataFrame:
    return series.member_series(_rated_by_member(spark, base), _t(spark, base, "gov_terms"), 3, True)


def member_series_yearly_raw(spark: SparkSession, base: str) -> DataFrame:
    return series.member_series(_rated_by_member(spark, base), _t(spark, base, "gov_terms"), 12, False)


def trim_empty_edges(spark: SparkSession, base: str) -> DataFrame:
    raw = series.party_series(_rated(spark, base), _t(spark, base, "gov_terms"), 1, False)
    return series.trim_empty_edges(raw, ["party"]).select("party", "term", "bin_start", "total_votes")


def forward_fill_gaps(spark: SparkSession, base: str) -> DataFrame:
    raw = series.party_series(_rated(spark, base), _t(spark, base, "gov_terms"), 1, False)
    trimmed = series.trim_empty_edges(raw, ["party"])
    return series.forward_fill_gaps(trimmed, ["party"], ["pro_pct", "anti_pct"]).select(
        "party", "term", *series.SERIES_COLUMNS
    )


def series_maxima(spark: SparkSession, base: str) -> DataFrame:
    """Chart-scale maxima: party and member series at 1, 3 and 12 months, chamber monthly."""
    return series.chart_maxima(_rated(spark, base), _t(spark, base, "gov_terms"), (1, 3, 12))


# --- documents --------------------------------------------------------------


def read_bill_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings of 2020 through 2022."""
    return _listings(spark, base, 2020, 2022)


def distinct_bills(spark: SparkSession, base: str) -> DataFrame:
    all_years = _t(spark, base, "bill_listings").select(
        "listing_year", F.col("codProposicao").alias("bill_id")
    )
    return ingest.distinct_bills(all_years)


def read_bill_details(spark: SparkSession, base: str) -> DataFrame:
    return landed.read_bill_details(spark, table_path(base, "bill_details"))


def _all_listings(spark: SparkSession, base: str) -> DataFrame:
    return _t(spark, base, "bill_listings").select(
        "listing_year", F.col("codProposicao").alias("bill_id"), F.col("dataVotacao").alias("vote_date_text")
    )


def link_bill_documents(spark: SparkSession, base: str) -> DataFrame:
    linked, _ = ingest.link_bill_documents(_all_listings(spark, base), _details(spark, base), _docs(spark, base))
    return linked


def bills_without_documents(spark: SparkSession, base: str) -> DataFrame:
    """Listed bills with no details or no landed document (the skipped bills)."""
    _, skipped = ingest.link_bill_documents(_all_listings(spark, base), _details(spark, base), _docs(spark, base))
    return skipped


def explode_roll_calls(spark: SparkSession, base: str) -> DataFrame:
    return ingest.explode_roll_calls(_docs(spark, base)).select(
        "bill_type", "bill_number", "bill_year", "fetched_at", "summary", "object",
        "date_text", "vote_time", "session", "ballots",
    )


def explode_ballots(spark: SparkSession, base: str) -> DataFrame:
    return ingest.explode_ballots(ingest.explode_roll_calls(_docs(spark, base))).select(
        "member_id", "member_name", "party_raw", "state", "vote", "date_text",
        "vote_time", "session", "bill_type", "bill_number", "bill_year",
    )


def extract_guidance(spark: SparkSession, base: str) -> DataFrame:
    return ingest.explode_roll_calls(_docs(spark, base)).select("roll_call_id", "guidance").distinct()


def derive_roll_call_id(spark: SparkSession, base: str) -> DataFrame:
    return (
        ingest.explode_roll_calls(_docs(spark, base))
        .select("date_text", "vote_time", "session", "roll_call_id")
        .distinct()
    )


def parse_vote_dates(spark: SparkSession, base: str) -> DataFrame:
    rc = ingest.explode_roll_calls(_docs(spark, base)).select("date_text")
    listed = _t(spark, base, "bill_listings").select(ustrip("dataVotacao").alias("date_text"))
    texts = rc.unionByName(listed).distinct()
    return texts.select("date_text", parse_day_first("date_text").alias("vote_date"))


def filter_listing_year(spark: SparkSession, base: str) -> DataFrame:
    rc = ingest.roll_calls_in_listing_year(_all_listings(spark, base), _details(spark, base), _docs(spark, base))
    return rc.select("listing_year", "bill_id", "roll_call_id", "vote_date").distinct()


def build_vote_table_from_documents(spark: SparkSession, base: str) -> DataFrame:
    """Full load of the landed documents, written partitioned by term and read back."""
    listings = _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR)
    out = fresh_dir(spark, "vote-table")
    load.load_documents(listings, _details(spark, base), _docs(spark, base), _dims(spark, base), out)
    return votetable.read_vote_table(spark, out)


def full_load_vote_table(spark: SparkSession, base: str) -> DataFrame:
    """Documents plus manual sessions, written partitioned by term and read back."""
    listings = _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR)
    out = fresh_dir(spark, "full-load")
    load.full_load(
        listings,
        _details(spark, base),
        _docs(spark, base),
        _manual(spark, base),
        _t(spark, base, "manual_sessions"),
        _t(spark, base, "id_overrides"),
        _t(spark, base, "ballots"),
        _dims(spark, base),
        output=out,
    )
    return votetable.read_vote_table(spark, out)


# --- refresh ----------------------------------------------------------------


def refresh_window(spark: SparkSession, base: str) -> DataFrame:
    return refresh.refresh_window(_t(spark, base, "ballots"), REFRESH_AS_OF)


def select_new_roll_calls(spark: SparkSession, base: str) -> DataFrame:
    latest = refresh.latest_vote_date(_t(spark, base, "ballots"))
    return refresh.select_new_roll_calls(_docs(spark, base), latest)


def incremental_refresh_vote_table(spark: SparkSession, base: str) -> DataFrame:
    """Stored table plus the roll calls after its latest day; only those are written."""
    increments = fresh_dir(spark, "increments")
    _refresh(spark, base, _docs(spark, base), increments, REFRESH_AS_OF)
    return refresh.refreshed_votes(_t(spark, base, "ballots"), increments).drop("run_date")


def _refresh(spark: SparkSession, base: str, documents: DataFrame, increments: str, as_of: dt.date) -> None:
    """One scheduled refresh on the table as the last one left it."""
    new = refresh.incremental_rows(
        refresh.refreshed_votes(_t(spark, base, "ballots"), increments),
        _all_listings(spark, base),
        _details(spark, base),
        documents,
        _dims(spark, base),
        end_year=as_of.year,
    )
    refresh.append_increment(new, increments, as_of)


def successive_refreshes(spark: SparkSession, base: str) -> DataFrame:
    """Four scheduled refreshes in a row, each on what the last one stored and the documents landed by then."""
    increments, documents = fresh_dir(spark, "increments"), _docs(spark, base)
    for day in REFRESH_DAYS:
        landed_by_then = documents.where(F.to_date("fetched_at") <= F.lit(day))
        _refresh(spark, base, landed_by_then, increments, day)
    return refresh.refreshed_votes(_t(spark, base, "ballots"), increments)


def refresh_window_empty_table(spark: SparkSession, base: str) -> DataFrame:
    """Listing years a refresh scans when no vote is stored yet."""
    return refresh.first_refresh_window(_all_listings(spark, base), REFRESH_AS_OF)


def first_install(spark: SparkSession, base: str) -> DataFrame:
    """Set up the vote table without a stored one: manual names match the documents just loaded."""
    out = fresh_dir(spark, "first-install")
    manual = landed.tag_manual_ballots(_t(spark, base, "install_ballots"))
    load.full_load(
        _listings(spark, base, FIRST_INSTALL_YEAR, LAST_LISTING_YEAR),
        _details(spark, base),
        _docs(spark, base),
        manual.withColumn("member_name", ustrip("member_name")),
        _t(spark, base, "install_sessions"),
        _t(spark, base, "install_overrides"),
        None,
        _dims(spark, base),
        output=out,
    )
    return votetable.read_vote_table(spark, out)


def load_checks(spark: SparkSession, base: str) -> DataFrame:
    """Everything in terms, stored votes and manual sessions that would stop or distort a load."""
    return audits.load_checks(
        _t(spark, base, "gov_terms"),
        _t(spark, base, "ballots"),
        _manual(spark, base),
        _t(spark, base, "manual_sessions"),
        _t(spark, base, "id_overrides"),
    )


def reconcile_with_source(spark: SparkSession, base: str) -> DataFrame:
    """Roll calls that a refresh lost or that the source corrected later."""
    listings = _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR)
    source = load.build_vote_table(listings, _details(spark, base), _docs(spark, base), _dims(spark, base)).votes
    return audits.reconcile_with_source(_t(spark, base, "ballots"), source)


def repair_vote_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored table with lost and corrected roll calls taken from the documents, written beside the old one."""
    listings, landed_votes = _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR), fresh_dir(spark, "source-votes")
    source = load.build_vote_table(listings, _details(spark, base), _docs(spark, base), _dims(spark, base), latest_only=True).votes
    votetable.write_vote_table(source, landed_votes)
    repaired = fresh_dir(spark, "repaired-votes")
    votetable.write_vote_table(refresh.repaired_votes(_t(spark, base, "ballots"), votetable.read_vote_table(spark, landed_votes)), repaired)
    return votetable.read_vote_table(spark, repaired)


def roll_call_results(spark: SparkSession, base: str) -> DataFrame:
    """How the chamber decided each roll call and by how much the government's side won."""
    return rollcalls.roll_call_results(_t(spark, base, "ballots"))


def party_line_loyalty(spark: SparkSession, base: str) -> DataFrame:
    """How often each member votes as most of their own party, per term."""
    return rollcalls.party_line_loyalty(_t(spark, base, "ballots"))


def stream_vote_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed documents table into a copy of the stored vote table.

    The documents file is read as a file stream (available files, then
    stop), rows are appended by key anti-join, and the table is read back.
    """
    table = fresh_dir(spark, "streamed-table")
    votetable.write_vote_table(_t(spark, base, "ballots"), table)
    docs_file = table_path(base, "roll_call_docs")
    query = stream_votes(
        spark,
        base,
        table,
        fresh_dir(spark, "stream-checkpoint"),
        _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR),
        _details(spark, base),
        _dims(spark, base),
        file_pattern=os.path.basename(docs_file),
        schema=spark.read.parquet(docs_file).schema,
    )
    query.awaitTermination()
    return votetable.read_vote_table(spark, table)


def stream_member_scorecards(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed documents table into member scorecards, and read those of the last batch."""
    folder, docs_file = fresh_dir(spark, "live-scorecards"), table_path(base, "roll_call_docs")
    query = stream_scorecards(
        spark,
        base,
        folder,
        _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR),
        _details(spark, base),
        _dims(spark, base),
        file_pattern=os.path.basename(docs_file),
        schema=spark.read.parquet(docs_file).schema,
    )
    query.awaitTermination()
    return read_scorecards(spark, folder)


def party_guidance_followed(spark: SparkSession, base: str) -> DataFrame:
    """How often members follow their own party's guidance, and how often it is the government's."""
    listings = _listings(spark, base, FIRST_LISTING_YEAR, LAST_LISTING_YEAR)
    documents, dims = _docs(spark, base), _dims(spark, base)
    ballots = load.document_ballots(listings, _details(spark, base), documents, dims, extra=("bench_digest",))
    return rollcalls.party_guidance_followed(ballots, ingest.bench_guidance(documents, dims.aliases))


# --- storage and export -----------------------------------------------------


def write_read_vote_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the vote table as Parquet and as CSV; return the CSV copy read back."""
    votes = _t(spark, base, "ballots")
    parquet_dir = fresh_dir(spark, "vote-table-parquet")
    csv_dir = fresh_dir(spark, "vote-table-csv")
    votetable.write_vote_table(votes, parquet_dir, "parquet")
    votetable.write_vote_table(votetable.read_vote_table(spark, parquet_dir), csv_dir, "csv")
    return votetable.read_vote_table(spark, csv_dir, "csv")


def build_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write every report family at 1, 3 and 12 months; returns the rows written per family."""
    built = reports.build_reports(
        spark, _t(spark, base, "ballots"), _t(spark, base, "gov_terms"), months=(1, 3, 12),
        work=fresh_dir(spark, "distinct-votes"),
    )
    folder = fresh_dir(spark, "reports")
    reports.write_reports(built, folder)
    counts = [
        spark.read.parquet(os.path.join(folder, name)).agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "rows")
        for name in built
    ]
    return reduce(DataFrame.unionByName, counts)


def export_report_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export scorecards and series as CSV; returns rows per written file."""
    built = reports.build_reports(
        spark, _t(spark, base, "ballots"), _t(spark, base, "gov_terms"), months=(1,),
        work=fresh_dir(spark, "distinct-votes"),
    )
    folder = fresh_dir(spark, "csv-export")
    reports.export_csv_reports(built, folder)
    files = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(folder)
    return files.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def export_json_documents(spark: SparkSession, base: str) -> DataFrame:
    """Export the JSON summaries; returns each document's name and size."""
    built = reports.build_reports(
        spark, _t(spark, base, "ballots"), _t(spark, base, "gov_terms"), months=(1,),
        work=fresh_dir(spark, "distinct-votes"),
    )
    folder = fresh_dir(spark, "json-export")
    reports.export_json_reports(built, folder)
    docs = spark.read.text(os.path.join(folder, "*"))
    name = F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+$", 1).alias("document")
    return docs.groupBy(name).agg(F.sum(F.length("value")).alias("chars"))


def refresh_reports(spark: SparkSession, base: str) -> DataFrame:
    """Append the increment, rebuild every report into a new run folder, stamp it last."""
    stored = _t(spark, base, "ballots")
    new = refresh.incremental_rows(
        stored, _all_listings(spark, base), _details(spark, base), _docs(spark, base),
        _dims(spark, base), end_year=LAST_LISTING_YEAR,
    )
    run = reports.refresh_reports(
        spark, stored, new, _t(spark, base, "gov_terms"), fresh_dir(spark, "report-runs")
    )
    return reports.stamped_runs(spark, os.path.dirname(run)).where(F.col("run").endswith(os.path.basename(run)))

