"""Conversation repair against a plain search for the cheapest edits.  All turns are made up for these tests."""

import hashlib
import random
from functools import cache

import pyarrow as pa

from plenaria.llm.conversations import Grammar, _rewritten, repair_conversations

BLANKS = " \t\n\x0b\f\r"


def _plain(turns: list[tuple[str, str]]) -> tuple:
    """Faults, price, edits and repaired text of one conversation, tried from its end backwards."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip(BLANKS)
        faults.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)

    @cache
    def best(at: int, last: str, inserted: int) -> tuple | None:
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        wanted = "assistant" if last == "u" else "user"

        def go(cost, edit, line, *state):
            rest = best(*state)
            if rest:
                ways.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            go(2, "I", (f"{wanted}:",), at, wanted[0], inserted + 1)
        if at < len(turns):
            role, text = turns[at]
            go(3, "D", (), at + 1, last, 0)
            if faults[at] not in ("blank", "duplicate"):
                more = int(faults[at] == "truncated")
                go(2 + more, "R", (f"{wanted}:{text}",), at + 1, wanted[0], 0)
                if role[:1] == wanted[0] or (role[:1] == "s" and not last):
                    go(more, "K", (f"{role}:{text}",), at + 1, role[0], 0)
        return min(ways) if ways else None

    cost, audit, lines = best(0, "", 0)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (*counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _found(spark, conversations: dict[int, list[tuple[str, str]]]) -> dict[int, tuple]:
    rows = [(conv, at, *turn) for conv, turns in conversations.items() for at, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    return {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) for r in found.collect()}


def test_equals_plain_search(spark):
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["One.", "Two!", "Three? ", "cut off", " \t", "Four"]
    conversations = {
        conv: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))] for conv in range(300)
    }
    assert _found(spark, conversations) == {conv: _plain(turns) for conv, turns in conversations.items()}


def test_one_very_long_conversation_over_many_batches(spark):
    turns = [("user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(25_000)]
    turns[12_345] = ("assistant", "Turn 3.")
    found = _found(spark, {1: turns, 2: turns[:2]})
    assert found[2][4:6] == (0, "KK")
    assert found[1][:5] == (0, 1, 0, 0, 5)
    assert found[1][5] == "K" * 12_345 + "DI" + "K" * 12_654


def test_nulls_ties_and_other_columns(spark):
    rows = [(1, 0, "user", "Hi.", 7), (1, None, "system", "Rules.", 7), (1, 4, None, None, 7), (1, 1, "assistant", "Yes.", 7),
            (None, 1, "user", "Hi.", 7), (None, 1, "user", "Hi.", 7)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert (found[1].audit, found[1].gaps, found[1].blank) == ("KKKD", 2, 1)
    assert (found[None].audit, found[None].duplicate, found[None].gaps) == ("KDI", 1, 0)
    assert repair_conversations(table.limit(0)).count() == 0


def test_any_grammar_gives_the_same_repairs():
    draw = random.Random(5)
    sequences = pa.array([bytes(draw.choices(range(9), k=draw.randint(0, 40))) for _ in range(200)] + [b"\x02\x04" * 5000])
    plain = Grammar(()).repair(sequences)
    assert Grammar(((2, 4), (9, 9), (10, 10), (8, 8), (4, 9))).repair(sequences) == plain


def test_rows_of_equal_symbols_pair_without_overlap():
    assert _rewritten(pa.array([b"\x01" * 5, b"\x01", b""]), [(1, 1)]).tolist() == [9, 9, 1, -1, 1, -1, -1]
