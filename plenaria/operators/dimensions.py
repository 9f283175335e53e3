"""Lookups against the small dimension tables: party names and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.session import bounded_broadcast

# Party description used when a party has none: one space, as the published
# files carry it (not NULL and not empty).
NO_DESCRIPTION = " "


def canonicalize_party(df: DataFrame, aliases: DataFrame, column: str = "party") -> DataFrame:
    """Replace old party names by their current name, one hop, case-sensitive.

    Unknown names pass through; an alias whose target is itself an alias is
    not followed.
    """
    lookup = bounded_broadcast(
        aliases.select(F.col("alias").alias("_alias"), F.col("canonical").alias("_canonical"))
    )
    return (
        df.join(lookup, F.col(column) == F.col("_alias"), "left")
        .withColumn(column, F.coalesce(F.col("_canonical"), F.col(column)))
        .drop("_alias", "_canonical")
    )


def describe_party(
    df: DataFrame, descriptions: DataFrame, column: str = "party", out: str = "party_description"
) -> DataFrame:
    """Attach the long name of each (canonical) party; unknown parties get one space."""
    lookup = bounded_broadcast(
        descriptions.select(F.col("party").alias("_dparty"), F.col("description").alias("_desc"))
    )
    return (
        df.join(lookup, F.col(column) == F.col("_dparty"), "left")
        .withColumn(out, F.coalesce(F.col("_desc"), F.lit(NO_DESCRIPTION)))
        .drop("_dparty", "_desc")
    )


def term_days(terms: DataFrame) -> DataFrame:
    """One row per calendar day of each term (both ends inclusive)."""
    return terms.select(
        F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("_day"),
        F.col("term").alias("_term"),
    )


def check_terms(terms: DataFrame) -> None:
    """Raise ``ValueError`` when two terms share a day or a term ends before it starts."""
    bad = terms.where(F.col("end_date") < F.col("start_date")).select("term").orderBy("term").collect()
    if bad:
        raise ValueError(f"terms ending before they start: {[r.term for r in bad]}")
    shared = term_days(terms).groupBy("_day").agg(F.array_sort(F.collect_list("_term")).alias("terms"))
    overlap = shared.where(F.size("terms") > 1).groupBy("terms").agg(F.min("_day").alias("first")).orderBy("first").collect()
    if overlap:
        raise ValueError("terms overlap: " + "; ".join(f"{' / '.join(r.terms)} from {r.first}" for r in overlap))


def assign_term(df: DataFrame, terms: DataFrame, date_column: str = "vote_date") -> DataFrame:
    """Label each row with the term whose closed interval holds its date, else NULL.

    The interval lookup is an equi-join on the day against a per-day calendar
    of the terms, so it is a hash join rather than a nested-loop range join.
    """
    days = bounded_broadcast(term_days(terms), max_rows=1_000_000)
    out = df.drop("term") if "term" in df.columns else df
    return (
        out.join(days, F.col(date_column) == F.col("_day"), "left")
        .withColumn("term", F.col("_term"))
        .drop("_day", "_term")
    )
