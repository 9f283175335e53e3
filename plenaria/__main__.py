"""Command line: ``python -m plenaria {load,reports,refresh} ...``.

Each command reads input tables from a folder of Parquet tables
(``ballots.parquet``, ``gov_terms.parquet``, ...) and writes into a folder
that must not exist yet, so a failed run never touches earlier output.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from pyspark.sql import SparkSession

from plenaria.plans import load, refresh, reports
from plenaria.session import read_table, table_path
from plenaria.sources import landed


def _dims(spark: SparkSession, tables: str) -> load.Dimensions:
    return load.Dimensions(
        terms=read_table(spark, tables, "gov_terms"),
        aliases=read_table(spark, tables, "party_aliases"),
        descriptions=read_table(spark, tables, "party_descriptions"),
    )


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    def landed_path(name: str) -> str:
        return os.path.join(args.xml, name) if args.xml else table_path(args.tables, name)

    fmt = "xml" if args.xml else "parquet"
    load.full_load(
        landed.read_bill_listings(spark, landed_path("bill_listings"), args.start_year, args.end_year, fmt),
        landed.read_landed_details(spark, landed_path("bill_details"), fmt),
        landed.read_roll_call_documents(spark, landed_path("roll_call_docs"), fmt),
        landed.tag_manual_ballots(read_table(spark, args.tables, "manual_ballots")),
        read_table(spark, args.tables, "manual_sessions"),
        read_table(spark, args.tables, "id_overrides"),
        None if args.first else read_table(spark, args.tables, "ballots"),
        _dims(spark, args.tables),
        output=args.output,
    )


def run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    votes = read_table(spark, args.tables, "ballots")
    if args.refreshes:
        votes = refresh.refreshed_votes(votes, reports.increments_folder(args.refreshes)).drop("run_date")
    built = reports.build_reports(
        spark,
        votes,
        read_table(spark, args.tables, "gov_terms"),
        months=args.months,
        work=os.path.join(args.output, "distinct-votes"),
    )
    reports.export_csv_reports(built, args.output)
    reports.export_json_reports(built, args.output)


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    stored = read_table(spark, args.tables, "ballots")
    listings = read_table(spark, args.tables, "bill_listings").selectExpr(
        "listing_year", "codProposicao AS bill_id", "dataVotacao AS vote_date_text"
    )
    new = refresh.incremental_rows(
        refresh.refreshed_votes(stored, reports.increments_folder(args.output)),
        listings,
        read_table(spark, args.tables, "bill_details"),
        read_table(spark, args.tables, "roll_call_docs"),
        _dims(spark, args.tables),
        end_year=args.end_year,
    )
    run = reports.refresh_reports(
        spark, stored, new, read_table(spark, args.tables, "gov_terms"), args.output, months=args.months
    )
    print(run)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plenaria", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="full load of documents and manual sessions into a vote table")
    p_load.add_argument("--tables", required=True)
    p_load.add_argument("--output", required=True)
    p_load.add_argument("--first", action="store_true", help="no vote table is stored yet; match names against the documents")
    p_load.add_argument("--xml", help="folder with the source's XML responses in bill_listings, bill_details and roll_call_docs")
    p_load.add_argument("--start-year", type=int, required=True)
    p_load.add_argument("--end-year", type=int, default=dt.date.today().year)
    p_rep = sub.add_parser("reports", help="build and export every report of a vote table")
    p_rep.add_argument("--tables", required=True)
    p_rep.add_argument("--output", required=True)
    p_rep.add_argument("--refreshes", help="output folder of earlier refreshes, whose votes belong to the table")
    p_rep.add_argument("--months", type=int, nargs="+", default=[1])
    p_ref = sub.add_parser("refresh", help="append new roll calls and rebuild reports into a new run folder")
    p_ref.add_argument("--tables", required=True)
    p_ref.add_argument("--output", required=True, help="folder of report runs")
    p_ref.add_argument("--end-year", type=int, default=dt.date.today().year)
    p_ref.add_argument("--months", type=int, nargs="+", default=[1])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"plenaria-{args.command}").getOrCreate()
    {"load": run_load, "reports": run_reports, "refresh": run_refresh}[args.command](spark, args)


if __name__ == "__main__":
    main()
