"""Small tables with results worked out by hand.  Members, parties and votes are made up for the test."""

import datetime as dt

import pytest

from plenaria.operators import rollcalls, scorecards, summaries
from plenaria.operators.cleaning import dedupe_votes, rated_votes
from plenaria.operators.dimensions import check_terms
from plenaria.schemas import VOTE_SCHEMA


def vote(member, party, cast, roll_call="r1", guidance="Sim", term="T", day=1):
    date = dt.date(2020, 3, day)
    return (member, f"Name {member}", "SP", party, " ", cast, guidance, date, "9:00", term, roll_call, "PL", "1", "2020")


def table(spark, *rows):
    return spark.createDataFrame(list(rows), VOTE_SCHEMA)


def test_roll_call_results(spark):
    votes = table(
        spark,
        vote("1", "A", "Sim"), vote("1", "A", "Sim"), vote("2", "A", "Sim"), vote("3", "B", "Não"), vote("4", "B", "-"),
        vote("5", "B", "Obstrução"),
        vote("1", "A", "Sim", "r2", "Não"), vote("2", "A", "Não", "r2", "Não"),
        vote("1", "A", "Sim", "r3", "Liberado"), vote("2", "A", "Sim", "r4", "Não"),
    )
    found = {r.roll_call_id: (r.yes_votes, r.no_votes, r.other_votes, r.margin, r.government_won) for r in rollcalls.roll_call_results(votes).collect()}
    assert found == {"r1": (2, 1, 1, 1, True), "r2": (1, 1, 0, 0, None), "r3": (1, 0, 0, None, None), "r4": (1, 0, 0, -1, False)}


def test_party_line_loyalty(spark):
    votes = table(
        spark,
        vote("1", "A", "Sim"), vote("2", "A", "Sim"), vote("3", "A", "Não"),
        # A tie leaves no line; in the next roll call the third member has joined another party.
        vote("1", "A", "Sim", "r2"), vote("2", "A", "Não", "r2"),
        vote("1", "A", "Não", "r3"), vote("3", "B", "Sim", "r3"), vote("4", "Sem Partido", "Sim", "r3"),
        vote("2", "A", "Sim", "r4", term=None),
    )
    found = {r.member_id: (r.counted_votes, r.line_votes, r.loyalty) for r in rollcalls.party_line_loyalty(votes).collect()}
    assert found == {"1": (2, 2, 1.0), "2": (1, 1, 1.0), "3": (2, 1, 0.5)}


def test_guided_roll_calls_and_history(spark):
    votes = rated_votes(table(
        spark,
        vote("1", "A", "Sim"), vote("2", "B", "Não"), vote("1", "A", "Sim", "r2", "Liberado"),
        vote("1", "A", "Não", "r3", "Não"), vote("2", "B", "Sim", "r4", "Sim", "U"),
    ))
    counts = {(r.term, r.party): r.roll_calls for r in scorecards.guided_roll_call_counts(votes).collect()}
    assert counts == {("T", None): 2, ("T", "A"): 2, ("T", "B"): 1, ("U", None): 1, ("U", "B"): 1}
    rows = summaries.historical_support(votes).collect()
    assert sorted(value for row in rows for value in row if isinstance(value, float)) == [0.67, 0.75, 1.0]


def test_every_conflicting_ballot_is_listed(spark):
    votes = table(spark, vote("1", "A", "Sim"), vote("1", "A", "Não"), vote("2", "A", "Sim"), vote("2", "A", "Sim"))
    assert [row.member_id for row in scorecards.duplicate_ballot_audit(dedupe_votes(votes)).collect()] == ["1"]


def test_overlapping_terms_are_all_listed(spark):
    terms = [(f"T{n}", dt.date(2000 + n, 1, 1), dt.date(2001 + n, 1, 1)) for n in range(8)]
    with pytest.raises(ValueError) as error:
        check_terms(spark.createDataFrame(terms, "term string, start_date date, end_date date"))
    assert all(f"T{n} / T{n + 1}" in str(error.value) for n in range(7))
