"""A small hand-worked case: one term, two members, one party switch.

The rows are made up for the test.  Member 1 moves from party A to party B
in June; roll call r4 is a free vote and leaves every rate.
"""

import datetime as dt

import pytest

from plenaria.operators.cleaning import rated_votes
from plenaria.operators.scorecards import member_scorecard, party_member_scorecard
from plenaria.operators.series import chamber_series, member_series, party_series
from plenaria.operators.summaries import historical_support
from plenaria.schemas import VOTE_SCHEMA


def d(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def example(spark):
    roll_calls = {
        "r1": ("2016-05-20", "Sim"),
        "r2": ("2016-06-07", "Não"),
        "r3": ("2016-06-21", "Sim"),
        "r4": ("2016-07-05", "Liberado"),
        "r5": ("2016-08-09", "Sim"),
    }
    ballots = [
        ("1", "Member One", "SP", "A", "r1", "Sim"),
        ("1", "Member One", "SP", "A", "r2", "Não"),
        ("1", "Member One", "SP", "B", "r3", "Obstrução"),
        ("1", "Member One", "SP", "B", "r4", "Sim"),
        ("1", "Member One", "SP", "B", "r5", "Sim"),
        ("2", "Member Two", "MG", "A", "r2", "Sim"),
        ("2", "Member Two", "MG", "A", "r5", "Abstenção"),
    ]
    rows = []
    for mid, name, state, party, rc, vote in ballots:
        day, guidance = roll_calls[rc]
        rows.append((mid, name, state, party, " ", vote, guidance, d(day), "10:00", "T", rc, "PL", "1", "2016"))
    votes = spark.createDataFrame(rows, VOTE_SCHEMA)
    # Exact repeats must not count twice.
    votes = votes.unionByName(votes.limit(2))
    terms = spark.createDataFrame([("T", d("2016-05-13"), d("2016-10-31"))], "term string, start_date date, end_date date")
    return rated_votes(votes), terms


def by(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_member_scorecard(example):
    rated, _ = example
    rows = by(member_scorecard(rated).collect(), "member_id")
    one, two = rows[("1",)], rows[("2",)]
    assert (one.party, one.pro_votes, one.total_votes, one.pro_pct, one.scope_roll_calls, one.attendance) == (
        "B", 3, 4, 0.75, 4, 1.0
    )
    assert (two.party, two.pro_votes, two.total_votes, two.pro_pct, two.attendance) == ("A", 0, 2, 0.0, 0.5)
    assert one.anti_pct == 0.25 and one.anti_votes == 1


def test_party_member_scorecard_splits_the_switcher(example):
    rated, _ = example
    rows = by(party_member_scorecard(rated).collect(), "party", "member_id")
    assert (rows[("A", "1")].pro_votes, rows[("A", "1")].total_votes, rows[("A", "1")].scope_roll_calls) == (2, 2, 3)
    assert rows[("A", "1")].attendance == 0.67 and rows[("A", "2")].attendance == 0.67
    assert (rows[("B", "1")].pro_pct, rows[("B", "1")].scope_roll_calls, rows[("B", "1")].attendance) == (0.5, 2, 1.0)


def test_member_series_fills_interior_gap_with_opening_party(example):
    rated, terms = example
    rows = sorted(member_series(rated, terms, 1, True).where("member_id = '1'").collect(), key=lambda r: r.bin_start)
    got = [(r.bin_start.date().isoformat(), r.pro_votes, r.total_votes, r.pro_pct, r.party, r.state) for r in rows]
    assert got == [
        ("2016-05-13", 1, 1, 1.0, "A", "SP"),
        ("2016-06-01", 1, 2, 0.5, "A", "SP"),
        ("2016-07-01", 0, 0, 0.5, "A", None),
        ("2016-08-01", 1, 1, 1.0, "B", "SP"),
    ]
    assert rows[0].bin_end == dt.datetime(2016, 5, 31, 23, 59, 59)


def test_member_series_raw_keeps_every_bin(example):
    rated, terms = example
    rows = sorted(member_series(rated, terms, 1, False).where("member_id = '1'").collect(), key=lambda r: r.bin_start)
    assert len(rows) == 6
    assert rows[-1].bin_end == dt.datetime(2016, 10, 31, 23, 59, 59)
    assert all(r.pro_pct is None and r.party is None and r.state is None for r in rows if r.total_votes == 0)


def test_chamber_series(example):
    rated, terms = example
    rows = sorted(chamber_series(rated, terms, 1, True).collect(), key=lambda r: r.bin_start)
    got = [(r.party, r.pro_votes, r.total_votes, r.pro_pct, r.roll_calls) for r in rows]
    assert got == [("todos", 1, 1, 1.0, 1), ("todos", 1, 3, 0.33, 2), ("todos", 0, 0, 0.33, 0), ("todos", 1, 2, 0.5, 1)]


def test_party_series_counts_add_up_to_chamber(example):
    rated, terms = example
    party = party_series(rated, terms, 1, False).groupBy().sum("total_votes").first()[0]
    chamber = chamber_series(rated, terms, 1, False).groupBy().sum("total_votes").first()[0]
    assert party == chamber == 6


def test_history_pools_votes(example):
    rated, _ = example
    rows = by(historical_support(rated).collect(), "term")
    assert rows[("historico",)].pro_pct == 0.5 and rows[("historico",)].total_votes == 6
    assert rows[("T",)].pro_votes == 3
