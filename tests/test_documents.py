"""Flattening landed documents: guidance, ids, years and cleaning.

All documents here are made up for the test.
"""

import datetime as dt

import pytest

from plenaria.operators.ingest import explode_ballots, explode_roll_calls, link_bill_documents
from plenaria.plans.load import Dimensions, build_vote_table
from plenaria.schemas import DOCUMENT_SCHEMA

FETCHED = dt.datetime(2022, 3, 1, 12, 0)


def ballot(name, mid, party, state, vote):
    return (name, mid, party, state, vote)


def roll_call(date, time, session, benches, ballots):
    return ("summary", date, time, "object", session, None if benches is None else (benches,), (ballots,))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        # One bill, three roll calls: two GOV. benches (first wins), no GOV. bench, no bench block.
        (" PL ", "10", "2021", ([
            roll_call("7/2/2021", "9:30", "11", [(" GOV. ", " Sim "), ("GOV.", "Não")],
                      [ballot(" Ana ", "1", "OLD", "SP", "Sim"), ballot("Bia", "", "PX", "RJ", "Sim"),
                       ballot("Caio", "3", "PX", "MG", "-"), ballot("Duda", "4", "PX", "BA", "Art. 17")]),
            roll_call("08/02/2021", "18:05", "12", [("PT", "Sim")], [ballot("Ana", "1", "PX", "SP", "Não")]),
            roll_call("31/12/2021", "10:00", "13", None, [ballot("Ana", "1", "PX", "SP", "Abstenção")]),
        ],), FETCHED),
        # Blank guidance stays blank.
        ("PEC", "5", "2022", ([roll_call("3/1/2022", "9:00", "14", [("GOV.", "")], [ballot("Ana", "1", "PX", "SP", "Sim")])],), FETCHED),
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_roll_call_header(docs):
    rows = {r.session: r for r in explode_roll_calls(docs).collect()}
    assert rows["11"].roll_call_id == "7-2-2021.9.30.11" and rows["11"].vote_date == dt.date(2021, 2, 7)
    assert rows["12"].roll_call_id == "08-02-2021.18.05.12"
    assert rows["11"].guidance == "Sim" and rows["12"].guidance == "Liberado" and rows["13"].guidance == "Liberado"
    assert rows["14"].guidance == ""
    assert rows["11"].bill_type == "PL" and rows["11"].ballots == 4


def test_ballots_are_stripped_not_filtered(docs):
    rows = explode_ballots(explode_roll_calls(docs)).collect()
    assert len(rows) == 7
    assert {r.member_name for r in rows} == {"Ana", "Bia", "Caio", "Duda"}


def test_vote_table_from_documents(spark, docs):
    listings = spark.createDataFrame(
        [(2021, "b10", "07/02/2021"), (2022, "b10", "03/01/2022"), (2022, "b5", "03/01/2022"), (2022, "b99", "03/01/2022")],
        "listing_year int, bill_id string, vote_date_text string",
    )
    details = spark.createDataFrame(
        [("b10", "PL", " 10", "2021\t"), ("b5", "PEC", "5", "2022"), ("b99", "REQ", "1", "2022")],
        "bill_id string, _tipo string, _numero string, _ano string",
    )
    dims = Dimensions(
        terms=spark.createDataFrame([("T", dt.date(2019, 1, 1), dt.date(2021, 12, 31))], "term string, start_date date, end_date date"),
        aliases=spark.createDataFrame([("OLD", "PX")], "alias string, canonical string"),
        descriptions=spark.createDataFrame([("PX", "Party X")], "party string, description string"),
    )
    result = build_vote_table(listings, details, docs, dims)
    rows = result.votes.collect()
    # The 2021 roll calls count once although the bill is listed again in 2022;
    # the empty id and the absent and chair codes drop; abstention stays.
    assert sorted((r.roll_call_id, r.vote) for r in rows) == [
        ("08-02-2021.18.05.12", "Não"),
        ("3-1-2022.9.00.14", "Sim"),
        ("31-12-2021.10.00.13", "Abstenção"),
        ("7-2-2021.9.30.11", "Sim"),
    ]
    first = [r for r in rows if r.roll_call_id.startswith("7-2")][0]
    assert (first.party, first.party_description, first.term, first.member_name) == ("PX", "Party X", "T", "Ana")
    later = [r for r in rows if r.roll_call_id.startswith("3-1")][0]
    assert later.term is None and later.guidance == ""
    assert [r.bill_id for r in result.skipped_bills.collect()] == ["b99"]
    linked, skipped = link_bill_documents(listings, details, docs)
    assert linked.count() == 3 and skipped.count() == 1
