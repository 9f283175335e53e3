"""Readers of landed listings, bill details, roll-call documents and manual sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plenaria.schemas import DETAILS_SCHEMA, DOCUMENT_SCHEMA, LISTING_SCHEMA, MANUAL_CSV_SCHEMA
from plenaria.operators.ingest import bill_keys
from plenaria.operators.cleaning import NON_VOTE_CODES
from plenaria.functions.text import ustrip

# Row tag of every landed XML document.
XML_ROW_TAG = "proposicao"


def _read(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "xml":
        return spark.read.schema(schema).option("rowTag", XML_ROW_TAG).xml(path)
    raise ValueError(f"unsupported format: {fmt!r}")


def _named_by_file(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """Landed XML responses whose ``key`` stands in the file's name only, percent-escaped."""
    inside = StructType([f for f in schema if f.name != key])
    stem = F.regexp_extract("_metadata.file_path", r"([^/]*)\.xml$", 1)
    # A path is a URI: it escapes the percent signs of the name once more.
    name = F.url_decode(F.replace(F.url_decode(F.replace(stem, F.lit("+"), F.lit("%2B"))), F.lit("+"), F.lit("%2B")))
    return _read(spark, path, "xml", inside).withColumn(key, name.cast(schema[key].dataType))


def read_bill_listings(
    spark: SparkSession, path: str, start_year: int, end_year: int, fmt: str = "parquet"
) -> DataFrame:
    """Yearly lists of floor votes for ``start_year``..``end_year`` inclusive.

    The year filter reaches the scan: it prunes ``listing_year=YYYY`` folders
    of landed files and row groups of a single table.  Landed XML responses
    are named ``YYYY.xml``; files of other years are not opened.
    """
    if start_year > end_year:
        raise ValueError(f"start_year {start_year} is after end_year {end_year}")
    if fmt == "xml":
        years = ",".join(str(year) for year in range(start_year, end_year + 1))
        raw = _named_by_file(spark, f"{path}/{{{years}}}.xml", LISTING_SCHEMA, "listing_year")
    else:
        raw = _read(spark, path, fmt, LISTING_SCHEMA)
    return raw.where(F.col("listing_year").between(start_year, end_year)).select(
        F.col("listing_year").cast("int").alias("listing_year"),
        F.col("codProposicao").alias("bill_id"),
        F.col("dataVotacao").alias("vote_date_text"),
    )


def read_landed_details(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bill details as landed, with the id each response was asked for.

    An XML response does not repeat that id; its file is named by it
    (``<bill id>.xml``).
    """
    if fmt == "xml":
        return _named_by_file(spark, path, DETAILS_SCHEMA, "bill_id")
    return _read(spark, path, fmt, DETAILS_SCHEMA)


def read_bill_details(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Bill id to its stripped type, number and year."""
    return bill_keys(read_landed_details(spark, path, fmt))


def read_roll_call_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One nested document per bill fetch, with all its roll calls."""
    raw = _read(spark, path, fmt, DOCUMENT_SCHEMA)
    cols = [
        F.col(f.name).cast("timestamp").alias(f.name) if f.name == "fetched_at" else F.col(f.name)
        for f in DOCUMENT_SCHEMA.fields
        if f.name in raw.columns
    ]
    return raw.select(*cols)


def session_key(path_col: F.Column) -> F.Column:
    """File stem: the path without its folders and a final ``.csv``."""
    return F.regexp_replace(F.regexp_extract(path_col, r"([^/]*)$", 1), r"\.csv$", "")


def tag_manual_ballots(manual: DataFrame, keep_all: bool = False) -> DataFrame:
    """Tag hand-compiled ballots with their session key and drop non-votes.

    ``manual`` has ``source_file, member_name, vote, party, state``.  Unless
    ``keep_all``, ballots whose stripped vote is absent (``-``) or the
    chair's (``Art. 17``) drop; ``AUSENTE`` and abstentions stay.
    """
    out = manual.select(
        session_key(F.col("source_file")).alias("session_key"),
        "member_name",
        "vote",
        "party",
        "state",
    )
    if not keep_all:
        stripped = ustrip(F.col("vote"))
        out = out.where(stripped.isNull() | ~stripped.isin(list(NON_VOTE_CODES)))
    return out


def read_manual_sessions(spark: SparkSession, path: str, keep_all: bool = False) -> DataFrame:
    """Every headerless session CSV under ``path`` in one read, tagged by file stem.

    Fields follow RFC 4180: a quote inside a quoted field is doubled.
    """
    raw = (
        spark.read.schema(MANUAL_CSV_SCHEMA)
        .option("header", "false")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )
    return tag_manual_ballots(raw, keep_all=keep_all)
