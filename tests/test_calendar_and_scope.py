"""Term calendars, bin assignment and argument checks."""

import datetime as dt

import pytest

from plenaria.operators.cleaning import select_scope
from plenaria.operators.dimensions import assign_term, check_terms
from plenaria.operators.series import assign_bins, term_calendar

TERMS = [
    ("Early", dt.date(2003, 1, 1), dt.date(2006, 12, 31)),
    ("Handover", dt.date(2015, 1, 1), dt.date(2016, 8, 30)),
    ("Late", dt.date(2016, 8, 31), dt.date(2018, 12, 31)),
    ("Short", dt.date(2019, 5, 13), dt.date(2019, 5, 20)),
]


@pytest.fixture(scope="module")
def terms(spark):
    return spark.createDataFrame(TERMS, "term string, start_date date, end_date date")


def test_mid_month_start_gets_a_stub(terms):
    rows = term_calendar(terms, 3).where("term = 'Late'").orderBy("bin_start").collect()
    starts = [r.bin_start.date() for r in rows[:3]]
    assert starts == [dt.date(2016, 8, 31), dt.date(2016, 9, 1), dt.date(2016, 12, 1)]
    assert rows[0].bin_end == dt.datetime(2016, 8, 31, 23, 59, 59)
    assert rows[-1].bin_end == dt.datetime(2018, 12, 31, 23, 59, 59)


def test_short_term_gets_one_clipped_bin(terms):
    rows = term_calendar(terms, 1).where("term = 'Short'").collect()
    assert [(r.bin_start, r.bin_end) for r in rows] == [
        (dt.datetime(2019, 5, 13), dt.datetime(2019, 5, 20, 23, 59, 59))
    ]


@pytest.mark.parametrize("months", list(range(1, 13)))
def test_bins_cover_each_term_exactly(terms, months):
    rows = term_calendar(terms, months).collect()
    for term, start, end in TERMS:
        bins = sorted((r.bin_start, r.bin_end) for r in rows if r.term == term)
        assert bins[0][0] == dt.datetime.combine(start, dt.time())
        assert bins[-1][1] == dt.datetime.combine(end, dt.time(23, 59, 59))
        for (s0, e0), (s1, _) in zip(bins, bins[1:]):
            assert e0 + dt.timedelta(seconds=1) == s1


@pytest.mark.parametrize("months", [0, 13, 2.5])
def test_bad_frequency_is_rejected(terms, months):
    with pytest.raises(ValueError):
        term_calendar(terms, months)


def test_votes_outside_their_term_fall_in_no_bin(spark, terms):
    votes = spark.createDataFrame(
        [("1", "Late", dt.date(2016, 8, 31)), ("2", "Late", dt.date(2016, 9, 2)), ("3", "Late", dt.date(2020, 1, 1))],
        "member_id string, term string, vote_date date",
    )
    rows = {r.member_id: r.bin_start.date() for r in assign_bins(votes, terms, 3).collect()}
    assert rows == {"1": dt.date(2016, 8, 31), "2": dt.date(2016, 9, 1)}


def test_assign_term_closed_intervals_and_gaps(spark, terms):
    dates = spark.createDataFrame(
        [(dt.date(2016, 8, 30),), (dt.date(2016, 8, 31),), (dt.date(2030, 1, 1),)], "vote_date date"
    )
    got = {r.vote_date: r.term for r in assign_term(dates, terms).collect()}
    assert got == {dt.date(2016, 8, 30): "Handover", dt.date(2016, 8, 31): "Late", dt.date(2030, 1, 1): None}


def test_overlapping_terms_are_rejected(spark):
    bad = spark.createDataFrame(
        [("A", dt.date(2000, 1, 1), dt.date(2000, 6, 30)), ("B", dt.date(2000, 6, 30), dt.date(2000, 12, 31))],
        "term string, start_date date, end_date date",
    )
    with pytest.raises(ValueError):
        check_terms(bad)


def test_scope_arguments(spark, terms):
    votes = spark.createDataFrame(
        [("1", "PX", "Late"), ("2", "PY", "Late"), ("3", "PX", "Early")], "member_id string, party string, term string"
    )
    assert select_scope(votes, terms, term="Late", party="TODOS").count() == 2
    assert select_scope(votes, terms, term="Late", party="PX").count() == 1
    assert select_scope(votes, terms, term="Short").count() == 0
    with pytest.raises(ValueError):
        select_scope(votes, terms, term="Nowhere")
    with pytest.raises(ValueError):
        select_scope(votes, terms, member_id="Todos")
