"""Reports on small tables with every expected row worked out by hand.

Members, parties and votes are made up for the test.
"""

import datetime as dt

import pytest

from plenaria.operators import scorecards, series, summaries
from plenaria.operators.cleaning import rated_votes
from tests.test_hand_worked import table, vote

CARD = "term string, member_id string, pro_votes long, anti_votes long, total_votes long, scope_roll_calls long"


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def cards(spark):
    return spark.createDataFrame(
        [("T", "1", 4, 0, 4, 4), ("T", "2", 1, 1, 2, 4), ("T", "3", 2, 2, 4, 4), ("T", "4", 1, 2, 3, 4), ("U", "1", 0, 1, 1, 2)], CARD
    )


def test_histogram_keeps_empty_bins(cards):
    found = rows(summaries.support_histogram(cards))
    assert len(found) == 2 * 101
    assert [row for row in found if row[2]] == [("T", 100, 1), ("T", 33, 1), ("T", 50, 2), ("U", 0, 1)]
    assert {row[1] for row in found if row[0] == "U"} == set(range(101))


def test_party_panels_and_their_histograms(spark):
    kind = "term string, party string, member_id string, pro_votes long, total_votes long"
    scored = spark.createDataFrame([("T", "A", "1", 1, 2), ("T", "A", "2", 1, 2), ("T", "B", "3", 1, 1), ("U", "A", "1", 1, 1)], kind)
    panels = spark.createDataFrame([("T", "A"), ("T", "C"), ("U", "B")], "term string, party string")
    chosen = summaries.select_party_panels(scored, panels)
    assert sorted(row.member_id for row in chosen.collect()) == ["1", "2"]
    found = rows(summaries.party_histograms(chosen, panels))
    assert len(found) == 3 * 101
    assert [row for row in found if row[3]] == [("T", "A", 50, 2)]


def test_participation_is_relative_to_the_busiest(cards):
    found = {(r.term, r.member_id): r.weight for r in summaries.participation_weight(cards).collect()}
    assert found == {("T", "1"): 1.0, ("T", "2"): 0.5, ("T", "3"): 1.0, ("T", "4"): 0.75, ("U", "1"): 1.0}


def test_stack_order_puts_busy_members_first_and_breaks_ties_by_id(spark, cards):
    tied = cards.unionByName(spark.createDataFrame([("T", "20", 1, 1, 2, 4)], CARD))
    found = {(r.term, r.member_id): (r.hundredths, r.position) for r in summaries.histogram_stack_order(tied).collect()}
    assert found == {
        ("T", "1"): (100, 1), ("T", "3"): (50, 1), ("T", "2"): (50, 2), ("T", "20"): (50, 3), ("T", "4"): (33, 1), ("U", "1"): (0, 1),
    }


def test_stance_splits_at_half(cards):
    assert rows(summaries.classify_stance(cards)) == [
        ("T", "1", "ally", 4, 100, 100), ("T", "2", "ally", 1, 50, 50), ("T", "3", "ally", 2, 50, 100),
        ("T", "4", "opposition", 2, 33, 75), ("U", "1", "opposition", 1, 0, 50),
    ]


def test_terms_against_all_time_support(spark):
    history = spark.createDataFrame(
        [("T", 3, 4), ("U", 1, 4), ("V", 2, 4), ("historico", 6, 12)], "term string, pro_votes long, total_votes long"
    )
    assert rows(summaries.compare_with_history(history)) == [("T", 75, 50, "above"), ("U", 25, 50, "below"), ("V", 50, 50, "equal")]


def test_directories_and_lookup_take_latest_members_and_earliest_descriptions(spark):
    late, early = vote("1", "B", "Sim", "r2", day=9), vote("1", "A", "Sim", "r1", day=2)
    votes = table(spark, late, early, vote("2", "A", "Sim", "r0", day=1)[:4] + ("Older name",) + vote("2", "A", "Sim", "r0", day=1)[5:])
    assert rows(summaries.party_directory(votes)) == [("A", "A"), ("B", "B")]
    assert rows(summaries.member_directory(votes)) == [("1", "Name 1 | B - SP"), ("2", "Name 2 | A - SP")]
    assert rows(summaries.entity_lookup(votes)) == [
        ("member", "1", "Name 1", "B", "SP", None), ("member", "2", "Name 2", "A", "SP", None),
        ("party", "A", "A", "A", None, "Older name"), ("party", "B", "B", "B", None, " "),
    ]


def test_party_switchers_return_to_a_party(spark):
    votes = rated_votes(table(
        spark,
        vote("1", "B", "Sim", "r1", day=1), vote("1", "A", "Sim", "r2", day=2), vote("1", "B", "Sim", "r3", day=3),
        vote("2", "A", "Sim", "r1", day=1), vote("2", "A", "Sim", "r2", day=2), vote("2", "C", "Sim", "r9", term="U", day=3),
    ))
    (found,) = scorecards.party_switchers(votes).collect()
    assert tuple(found) == ("T", "1", ["B", "A"], "B", "B", 2)


SERIES = "party string, term string, bin_start int, pro_votes long, anti_votes long, total_votes long"


def test_term_totals_round_half_up(spark):
    bins = spark.createDataFrame([("A", "T", 1, 1, 3, 4), ("A", "T", 2, 0, 4, 4), ("A", "U", 3, 0, 0, 0)], SERIES)
    assert rows(summaries.entity_term_totals(bins)) == [("A", "T", 1, 7, 8, 13), ("A", "U", 0, 0, 0, None)]


def test_timeline_runs_backwards(spark):
    bins = spark.createDataFrame([("A", "T", 1, 1, 0, 1), ("A", "T", 2, 1, 0, 1), ("A", "U", 3, 1, 0, 1), ("B", "T", 1, 1, 0, 1)], SERIES)
    terms = spark.createDataFrame([("T", dt.date(2019, 1, 1)), ("U", dt.date(2023, 1, 1))], "term string, start_date date")
    assert rows(summaries.entity_timeline(bins, terms)) == [("A", "T", 1, 2, 2), ("A", "T", 2, 2, 1), ("A", "U", 3, 1, 1), ("B", "T", 1, 1, 1)]


def test_chart_scales_take_the_larger_side(spark):
    # Party A: two for and three against in March; each member votes at most three times.
    cast = [("1", "Sim", "r1"), ("2", "Sim", "r1"), ("3", "Não", "r1"), ("3", "Não", "r2"), ("3", "Não", "r3")]
    votes = rated_votes(table(spark, *(vote(m, "A", v, r) for m, v, r in cast), vote("9", "B", "Não", "r1")))
    terms = spark.createDataFrame([("T", dt.date(2020, 1, 1), dt.date(2020, 12, 31))], "term string, start_date date, end_date date")
    assert rows(series.chart_maxima(votes, terms)) == [("deputados", 3), ("partidos", 3), ("todos", 4)]
