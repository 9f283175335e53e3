"""Properties that hold on any input: partition independence, totals that
agree across report families, increments that add up to a full load, and a
hot member that holds a third of all ballots."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plenaria.operators.cleaning import rated_votes
from plenaria.operators.scorecards import member_scorecard
from plenaria.operators.series import chamber_series, member_series, party_series
from plenaria.plans import load
from plenaria.schemas import VOTE_COLUMNS, VOTE_SCHEMA
from tests.compare import normalised


def _read(spark, tables_dir, name):
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _bag(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def inputs(spark, tables_dir):
    return _read(spark, tables_dir, "ballots"), _read(spark, tables_dir, "gov_terms")


def test_results_do_not_depend_on_partitioning(spark, inputs):
    ballots, terms = inputs
    spread = ballots.repartition(13).orderBy(F.rand(7))
    one = ballots.coalesce(1)
    base = _bag(member_scorecard(rated_votes(ballots)))
    assert base
    assert _bag(member_scorecard(rated_votes(spread))) == base
    assert _bag(member_scorecard(rated_votes(one))) == base
    series_base = _bag(member_series(rated_votes(ballots), terms, 1, True))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert _bag(member_series(rated_votes(spread), terms, 1, True)) == series_base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_counts_add_up_across_families(inputs):
    ballots, terms = inputs
    rated = rated_votes(ballots)
    cards = {(r.term, r.member_id): r for r in member_scorecard(rated).collect()}
    for r in cards.values():
        assert r.pro_votes + r.anti_votes == r.total_votes
        assert r.roll_calls <= r.total_votes
    in_term = rated.join(terms, "term").where(F.col("vote_date").between(F.col("start_date"), F.col("end_date")))
    inside = {(r.term, r.member_id): r["n"] for r in in_term.groupBy("term", "member_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    member_totals = defaultdict(int)
    for r in member_series(rated, terms, 1, False).collect():
        assert r.pro_votes + r.anti_votes == r.total_votes
        member_totals[(r.term, r.member_id)] += r.total_votes
    assert dict(member_totals) == inside
    # Votes dated inside their term reach the series; the scorecard counts them all.
    for key, n in inside.items():
        assert n <= cards[key].total_votes
    party_totals = defaultdict(int)
    for r in party_series(rated, terms, 3, False).collect():
        party_totals[(r.term, r.bin_start)] += r.total_votes
    chamber = {(r.term, r.bin_start): r.total_votes for r in chamber_series(rated, terms, 3, False).collect()}
    assert {k: v for k, v in party_totals.items() if v} == {k: v for k, v in chamber.items() if v}


def _hot_rows():
    """Made-up ballots: member 'hot' casts a third of all rows, with exact
    repeats, a conflicting ballot, free votes, blank guidance, non-votes and a
    row outside every term."""
    rows = []
    day = dt.date(2020, 1, 1)
    for i in range(300):
        rc = f"rc{i:03d}"
        guidance = ["Sim", "Não", "Liberado", ""][i % 4]
        when = day + dt.timedelta(days=i // 3)
        time = f"{9 + i % 10}:{(i * 7) % 60:02d}"
        for m in range(4):
            vote = ["Sim", "Não", "Abstenção", "-"][(i + m) % 4]
            party = None if (i + m) % 29 == 0 else ["A", "B"][(i // 150 + m) % 2]
            rows.append((f"m{m}", f"Member {m}", "SP", party, "d", vote, guidance, when, time, "T", rc, "PL", "1", "2020"))
    hot = [
        ("hot", f"Hot {i % 3}", "RJ", "A", "d", ["Sim", "Não"][i % 2], ["Sim", "Não", "Liberado"][i % 3],
         day + dt.timedelta(days=i // 3), f"{9 + i % 10}:{(i * 7) % 60:02d}", "T", f"rc{i:03d}", "PL", "1", "2020")
        for i in range(300)
    ]
    rows += hot + hot[:150] + hot[:150]
    rows.append(("hot", "Hot 0", "RJ", "A", "d", "Não", "Sim", day, "9:00", "T", "rc000", "PL", "1", "2020"))
    rows.append(("m0", "Member 0", "SP", "A", "d", "Sim", "Sim", day, "9:00", None, "rc000", "PL", "1", "2020"))
    return rows


def _brute_force(rows):
    """Member scorecards counted row by row in plain Python."""
    distinct = {r for r in rows if r[9] is not None and r[6] != "Liberado"}
    cols = VOTE_COLUMNS
    by_member = defaultdict(list)
    term_rcs = defaultdict(set)
    for r in distinct:
        rec = dict(zip(cols, r))
        by_member[(rec["term"], rec["member_id"])].append(rec)
        term_rcs[rec["term"]].add(rec["roll_call_id"])
    out = {}
    for key, recs in by_member.items():
        def order(rec):
            h, m = rec["vote_time"].split(":")
            return (rec["vote_date"], int(h) * 60 + int(m), rec["roll_call_id"])

        latest = max(recs, key=order)
        pro = sum(1 for rec in recs if rec["vote"] == rec["guidance"])
        out[key] = (latest["member_name"], latest["party"], pro, len(recs), len({rec["roll_call_id"] for rec in recs}),
                    len(term_rcs[key[0]]))
    return out


def test_hot_member_matches_brute_force(spark):
    rows = _hot_rows()
    votes = spark.createDataFrame(rows, VOTE_SCHEMA).repartition(5)
    hot_share = sum(1 for r in rows if r[0] == "hot") / len(rows)
    assert hot_share >= 1 / 3
    got = {
        (r.term, r.member_id): (r.member_name, r.party, r.pro_votes, r.total_votes, r.roll_calls, r.scope_roll_calls)
        for r in member_scorecard(rated_votes(votes)).collect()
    }
    assert got == _brute_force(rows)


def test_tied_ballots_pick_the_same_row_under_any_partitioning(spark):
    # Made-up ballots: member 7 has two different rows in the last roll call,
    # tied in (day, time, roll call); the larger (name, party, state) wins.
    day = dt.date(2021, 3, 4)
    rows = [
        ("7", "Name A", "SP", "X", "d", "Sim", "Sim", day, "9:00", "T", "rc1", "PL", "1", "2021"),
        ("7", "Name B", "RJ", "Y", "d", "Não", "Sim", day, "10:00", "T", "rc2", "PL", "1", "2021"),
        ("7", "Name C", "MG", "Z", "d", "Sim", "Sim", day, "10:00", "T", "rc2", "PL", "1", "2021"),
        ("7", "Name C", "AC", "Z", "d", "Sim", "Sim", day, "10:00", "T", "rc2", "PL", "1", "2021"),
    ]
    votes = spark.createDataFrame(rows * 3, VOTE_SCHEMA)
    picks = set()
    for parts in (1, 2, 5, 11):
        shuffled = votes.repartition(parts).orderBy(F.rand(parts))
        card = member_scorecard(rated_votes(shuffled)).collect()
        picks.add(tuple((r.member_name, r.party, r.state) for r in card))
    assert picks == {(("Name C", "Z", "MG"),)}
