"""Studies of stored votes against plain Python versions, on small made-up tables with odd rows."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from plenaria.operators import chamber, trends
from plenaria.operators.cleaning import rated_votes
from plenaria.operators.scorecards import scorecard_changes
from plenaria.schemas import VOTE_COLUMNS, VOTE_SCHEMA

PARTIES = ["AAA", "BBB", "Sem Partido"]


def ballot(member, party, vote, guidance, date, time, term, roll_call, bill="1"):
    row = {name: "" for name in VOTE_COLUMNS}
    row |= {"member_id": member, "member_name": f"Member {member}", "state": "SP", "party": party, "party_description": " "}
    row |= {"vote": vote, "guidance": guidance, "vote_date": date, "vote_time": time, "term": term, "roll_call_id": roll_call}
    return row | {"bill_type": "PL", "bill_number": bill, "bill_year": "2003"}


@pytest.fixture(scope="module")
def ballots():
    draw, rows = random.Random(11), []
    for term, start in (("One", dt.date(2003, 1, 30)), ("Two", dt.date(2004, 2, 3)), (None, dt.date(2006, 1, 1))):
        at = dt.datetime.combine(start, dt.time(9))
        party = {str(m): draw.choice(PARTIES) for m in range(12)}
        for call in range(22):
            at += dt.timedelta(minutes=draw.choice([20, 180, 181, 700, 40_000, 130_000]))
            guidance = draw.choice(["Sim", "Não", "", "Liberado", "Obstrução"])
            for member in party:
                if draw.random() < 0.05:
                    party[member] = draw.choice(PARTIES)
                vote = draw.choice(["Sim", "Não"]) if draw.random() < 0.3 else ("Sim" if (int(member) < 6) == (call % 3 > 0) else "Não")
                vote = draw.choice(["-", "Abstenção", "Art. 17"]) if draw.random() < 0.1 else vote
                if draw.random() < 0.85:
                    rows.append(ballot(member, party[member], vote, guidance, at.date(), f"{at.hour}:{at.minute:02}", term, f"{term}{call // 2}", str(call)))
    rows += [{**rows[5], "member_id": ""}, {**rows[7], "vote": "Não", "party": "BBB"}, {**rows[7], "vote": "Sim"}]
    return rows + rows[10:40]


@pytest.fixture(scope="module")
def table(spark, ballots):
    return spark.createDataFrame([[row[name] for name in VOTE_COLUMNS] for row in ballots], VOTE_SCHEMA).repartition(3)


def distinct(ballots):
    return [dict(row) for row in {tuple(row.items()) for row in ballots}]


def rated(ballots):
    return [row for row in distinct(ballots) if row["term"] and row["guidance"] != "Liberado"]


def call_of(row):
    return row["roll_call_id"], row["bill_type"], row["bill_number"], row["bill_year"]


def minutes(row):
    hours, rest = row["vote_time"].split(":")
    return int(hours) * 60 + int(rest)


def rows_of(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_rolling_support_equals_a_count_for_each_day(table, ballots):
    votes, want = rated(ballots), []
    for kind, entity in (("member", "member_id"), ("party", "party"), ("chamber", None)):
        own = defaultdict(list)
        for row in votes:
            own[row[entity] if entity else "todos", row["term"]].append(row)
        for (name, term), mine in own.items():
            for day in {row["vote_date"] for row in mine}:
                near = [row["vote"] == row["guidance"] for row in mine if 0 <= (day - row["vote_date"]).days < 90]
                want.append((kind, name, term, day, sum(near), len(near), sum(near) / len(near)))
    assert rows_of(trends.rolling_support(rated_votes(table))) == sorted(want)


def plain_stretches(pro, total):
    """The best of all splits: lowest cost, then fewest breaks, then earliest breaks."""
    ways = []
    for size in range(len(pro)):
        for breaks in itertools.combinations(range(1, len(pro)), size):
            cost = size * math.log(sum(total))
            for a, b in zip([0, *breaks], [*breaks, len(pro)]):
                n = sum(total[a:b])
                cost -= sum(k * math.log(k / n) for k in (sum(pro[a:b]), n - sum(pro[a:b])) if k)
            ways.append((cost, size, list(breaks)))
    least = min(ways)[0]
    return min((way for way in ways if way[0] <= least + 1e-9), key=lambda way: way[1:])[2]


def test_best_stretches_equal_all_splits():
    draw = random.Random(2)
    for _ in range(150):
        total = [draw.choice([1, 2, 8, 20]) for _ in range(draw.randint(1, 9))]
        pro = [draw.choice([0, n, draw.randint(0, n)]) for n in total]
        assert trends.best_stretches(np.array(pro), np.array(total)) == plain_stretches(pro, total)


def test_support_breaks_cover_every_vote_once(spark, table, ballots):
    found = trends.support_breaks(rated_votes(table)).collect()
    votes = rated(ballots)
    assert sum(row.total_votes for row in found) == len(votes)
    assert sum(row.pro_votes for row in found) == sum(row["vote"] == row["guidance"] for row in votes)
    turned = [ballot("7", "AAA", "Sim" if month < 6 else "Não", "Sim", dt.date(2003, month, day), "9:00", "One", f"{month}.{day}")
              for month in range(1, 12) if month != 6 for day in range(1, 9)]
    frame = spark.createDataFrame([[row[name] for name in VOTE_COLUMNS] for row in turned], VOTE_SCHEMA)
    assert rows_of(trends.support_breaks(rated_votes(frame))) == [
        ("One", "7", 1, dt.date(2003, 1, 1), dt.date(2003, 5, 1), 40, 40, 1.0),
        ("One", "7", 2, dt.date(2003, 7, 1), dt.date(2003, 11, 1), 0, 40, 0.0),
    ]


def test_intervals_are_reproducible_and_cover_the_planted_rate(spark, table, ballots):
    first = rows_of(trends.support_intervals(rated_votes(table)))
    assert first == rows_of(trends.support_intervals(rated_votes(table.repartition(7))))
    votes = Counter((row["term"], party) for row in rated(ballots) for party in (row["party"], "todos"))
    assert {row[:2]: row[2] for row in first} == votes
    # Sixty parties with a planted rate of 0.7 in 60 roll calls each, whose votes go together.
    draw, rows = random.Random(4), []
    for party in range(60):
        for call in range(60):
            vote = "Sim" if draw.random() < 0.7 else "Não"
            rows += [ballot(str(m), f"P{party}", vote, "Sim", dt.date(2003, 1, 1), "9:00", "One", f"{party}.{call}") for m in range(3)]
    frame = spark.createDataFrame([[row[name] for name in VOTE_COLUMNS] for row in rows], VOTE_SCHEMA)
    found = [row for row in trends.support_intervals(rated_votes(frame)).collect() if row.party != "todos"]
    assert sum(row.low <= 0.7 <= row.high for row in found) >= 52
    assert all(0.15 < row.high - row.low < 0.32 for row in found)


def test_sittings_equal_a_walk_through_all_roll_calls(table, ballots):
    def moment(row):
        return dt.datetime.combine(row["vote_date"], dt.time()) + dt.timedelta(minutes=minutes(row))

    calls = sorted({(moment(row), *call_of(row)) for row in ballots})
    groups = []
    for call in calls:
        if groups and call[0] - groups[-1][-1][0] <= dt.timedelta(hours=3):
            groups[-1].append(call)
        else:
            groups.append([call])
    present = defaultdict(set)
    for row in ballots:
        if row["member_id"] and row["vote"] not in ("-", "Art. 17"):
            present[(moment(row), *call_of(row))].add(row["member_id"])
    want = []
    for group in groups:
        came = set.union(*[present[call] for call in group])
        want.append((group[0][0], group[-1][0], len(group), len(came), len(set.intersection(*[present[call] for call in group]))))
    assert rows_of(chamber.sittings(table)) == want
    assert any(b - a == dt.timedelta(hours=3) for group in groups for (a, *_), (b, *_) in zip(group, group[1:]))
    assert any(group[0][0].date() != group[-1][0].date() for group in groups)


def test_turnout_equals_a_nested_loop_over_members(table, ballots):
    votes = [row for row in distinct(ballots) if row["term"] and row["member_id"] and row["vote"] not in ("-", "Art. 17")]
    own = defaultdict(list)
    for row in votes:
        own[row["term"], row["member_id"]].append(row)
    want = []
    for call in {(row["term"], row["vote_date"], *call_of(row)) for row in votes}:
        seats, voted = Counter(), Counter()
        for (term, _), mine in own.items():
            days = [row["vote_date"] for row in mine]
            if term == call[0] and min(days) <= call[1] <= max(days):
                past = [row for row in mine if row["vote_date"] <= call[1]]
                party = max(past, key=lambda row: (row["vote_date"], minutes(row), row["roll_call_id"], row["party"]))["party"]
                seats[party] += 1
                voted[party] += any((row["vote_date"], *call_of(row)) == call[1:] for row in mine)
        want += [(*call, party, n, voted[party], n - voted[party]) for party, n in seats.items()]
    assert rows_of(chamber.party_turnout(table)) == sorted(want)


@pytest.mark.parametrize("seats", [[3], [1, 1], [51, 30, 19], [4, 3, 3, 2, 1, 1], [9, 7, 7, 5, 4, 3, 3, 2, 2, 1, 1, 1]])
def test_tipping_shares_equal_all_coalitions(seats):
    for player, share in enumerate(chamber.tipping_shares(seats)):
        others = seats[:player] + seats[player + 1 :]
        sums = [sum(group) for size in range(len(seats)) for group in itertools.combinations(others, size)]
        tips = sum(2 * total <= sum(seats) < 2 * (total + seats[player]) for total in sums)
        assert share == tips / len(sums)


def test_members_without_party_are_players_of_their_own(spark):
    rows = [("One", "AAA")] * 2 + [("One", "BBB")] + [("One", "Sem Partido")] * 2 + [("Two", "AAA")]
    found = rows_of(chamber.voting_power(spark.createDataFrame(rows, "term string, party string")))
    # Five seats: AAA tips 6 of the 8 coalitions of the others, every single seat 2 of 8.
    assert found == [("One", "AAA", 2, 0.75, 0.5), ("One", "BBB", 1, 0.25, 1 / 6), ("Two", "AAA", 1, 1.0, 1.0)]


def yes_no(ballots, term):
    votes = [row for row in distinct(ballots) if row["term"] == term and row["vote"] in ("Sim", "Não")]
    members, calls = (sorted({key(row) for row in votes}) for key in (lambda row: row["member_id"], call_of))
    cast = [(members.index(row["member_id"]), calls.index(call_of(row)), 1 if row["vote"] == "Sim" else -1) for row in votes]
    return members, len(calls), np.array(cast)


def loss_of(x, calls, cast):
    loss = x @ x
    for call in range(calls):
        member, _, y = cast[cast[:, 1] == call].T
        parts = np.stack([np.ones(len(y)), x[member]], axis=1)
        best = np.linalg.solve(parts.T @ parts + np.diag([0, 1]), parts.T @ y)
        loss += ((y - parts @ best) ** 2).sum() + best[1] ** 2
    return loss


def test_scorecard_changes(spark):
    kinds = "term string, member_id string, member_name string, party string, pro_pct double, total_votes long, attendance double"
    old = [("T", "1", "A", "X", 0.5, 10, 0.9), ("T", "2", "B", "X", 0.5, 10, 0.9), ("T", "3", "C", "X", 0.5, 10, 0.9), ("T", "9", "Z", "X", 0.1, 1, 0.1)]
    new = [("T", "1", "New name", "Y", 0.5, 10, 0.9), ("T", "2", "B", "Y", 0.5, 10, 0.8), ("T", "3", "C", "X", 0.6, 11, 0.9), ("T", "4", "D", "X", 1.0, 1, 0.1)]
    found = scorecard_changes(spark.createDataFrame(old, kinds), spark.createDataFrame(new, kinds))
    assert found.columns[4:] == ["old_pro_pct", "new_pro_pct", "old_votes", "new_votes", "old_attendance", "new_attendance"]
    assert [tuple(row) for row in found.orderBy("member_id").collect()] == [
        ("T", "2", "B", "Y", 0.5, 0.5, 10, 10, 0.9, 0.8),
        ("T", "3", "C", "X", 0.5, 0.6, 10, 11, 0.9, 0.9),
        ("T", "4", "D", "X", None, 1.0, None, 1, None, 0.1),
    ]
