"""Cheapest repair of broken conversations: faulty turns go, and user and assistant take turns.

A conversation is a sequence of symbols, one for each role and fault.  Pairs of
symbols that occur often, in whatever conversations, become rules of a shared
grammar (Re-Pair).  Each symbol and rule has one min-plus matrix: the cheapest
edits that lead from one state of the turn order to another.  A rule's matrix is
the product of its two parts, computed once per worker and used for every
conversation; its edits are ropes, which share the parts' text instead of
copying it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import kept, saved

# Roles that the turn order knows, by their first letter; any other role is the fourth.
ROLES = "sua"
# Symbols: twice the role's place, plus one if the text is truncated; a blank or repeated turn has the last one.
MUST_GO = 8
# Rules of the grammar at most, and rules found per pass over the data.  Symbols
# without a rule are multiplied one by one, so the bound never changes a result.
MOST_RULES = 512
RULES_A_PASS = 64
LEAST_USES = 4
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

_BLANKS = " \t\n\x0b\f\r"
# A cheapest path and its edits: a text, or two ropes one after the other.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _turn_order(*more: str) -> list[Column]:
    """Turns in order, nulls first; turns with one number by role and text, so that equal ones are neighbours."""
    return [F.col("conv_id").asc_nulls_first(), *[F.col(name) for name in more], F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _stopped(turns: DataFrame) -> DataFrame:
    """One narrow row per turn, in order within each conversation: its role, and ``state`` 0 whole, 1 truncated, 2 blank."""
    end = F.substring(F.rtrim(F.col("text"), F.lit(_BLANKS)), -1, 1)
    state = F.when(end == "", 2).when(end.isin(*".!?"), 0).otherwise(1).cast("int")
    narrow = saved(turns.select("conv_id", "turn", "role", "digest", state.alias("state")), "turns")
    # The first turn of every message that a conversation holds more than once.
    said = narrow.groupBy("conv_id", "role", "digest").agg(
        F.count("*").alias("times"), F.min(F.coalesce("turn", F.lit(-(1 << 63)))).alias("first")
    )
    again = said.where("times > 1").select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"), "first"
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    marked = narrow.join(again, same, "left").drop("_conv", "_role", "_digest")
    return marked.repartition("conv_id").sortWithinPartitions(*_turn_order())


def _changes(values: list[pa.Array], held: list | None) -> np.ndarray:
    """Whether each row differs from the one before it; nulls are equal."""
    out = np.zeros(len(values[0]), bool)
    for k, column in enumerate(values):
        filled = column.fill_null("" if pa.types.is_string(column.type) else 0)
        for part in (filled, column.is_null()):
            plain = part.to_numpy(zero_copy_only=False)
            out[1:] |= plain[1:] != plain[:-1]
        out[:1] |= held is None or held[k] != column[0].as_py()
    return out


def _sequences(turns: DataFrame) -> DataFrame:
    """Each conversation's symbols in order, with the counts of its faults."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The conversation at the end of a batch may go on in the next one.
        held, open_row, initial = None, None, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            conv, turn, role, digest = (batch.column(name) for name in ("conv_id", "turn", "role", "digest"))
            new = _changes([conv], held and held[:1])
            new_turn = _changes([conv, turn], held and held[:2])
            repeat = ~_changes([conv, turn, role, digest], held)
            state, turns = batch.column("state").to_numpy(), turn.fill_null(-(1 << 63)).to_numpy()
            first = batch.column("first").fill_null((1 << 63) - 1).to_numpy()
            blank = state == 2
            duplicate = ~blank & ((turns > first) | repeat)
            truncated = ~blank & ~duplicate & (state == 1)
            initials = np.array([ROLES.find(text[:1]) if text else -1 for text in role.to_pylist()])
            before = np.concatenate([[initial], initials[:-1]])
            fits = ((before == 2) & (initials == 1)) | ((initials == 2) & (before == 1)) | ((before == 0) & (initials == 1))
            role_place = np.where(initials < 0, len(ROLES), initials)
            symbols = np.where(blank | duplicate, MUST_GO, role_place * 2 + truncated).astype(np.uint8)
            starts = np.flatnonzero(new)
            if not new[0]:
                starts = np.concatenate([[0], starts])
            sums = [np.add.reduceat(flags.astype(np.int64), starts) for flags in
                    (blank, duplicate, truncated, ~new & ~fits, new_turn & turn.is_valid().to_numpy(zero_copy_only=False))]
            rows = []
            for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(new)])):
                known = turns[a:b][turns[a:b] > -(1 << 63)]
                span = [int(known[0]), int(known[-1])] if len(known) else None
                rows.append([conv[int(a)].as_py(), [symbols[a:b].tobytes()], [int(total[k]) for total in sums], span])
            if open_row is not None:
                if new[0]:
                    rows.insert(0, open_row)
                else:
                    head = rows[0]
                    open_row[1] += head[1]
                    open_row[2] = [x + y for x, y in zip(open_row[2], head[2])]
                    open_row[3] = [open_row[3][0], head[3][1]] if open_row[3] and head[3] else open_row[3] or head[3]
                    rows[0] = open_row
            open_row = rows.pop()
            if rows:
                yield _sequence_rows(rows, conv.type)
            last = batch.num_rows - 1
            held, initial = [column[last].as_py() for column in (conv, turn, role, digest)], initials[last]
        if open_row is not None:
            yield _sequence_rows([open_row], conv.type)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(
        gather, f"conv_id {kind}, symbols binary, blank long, duplicate long, truncated long, illegal long, gaps long"
    )


def _sequence_rows(rows: list[list], kind: pa.DataType) -> pa.RecordBatch:
    gaps = [span[1] - span[0] + 1 - sums[4] if span else 0 for _, _, sums, span in rows]
    columns = [pa.array([row[0] for row in rows], kind), pa.array([b"".join(row[1]) for row in rows], pa.binary())]
    columns += [pa.array([row[2][k] for row in rows], pa.int64()) for k in range(4)]
    names = ["conv_id", "symbols", "blank", "duplicate", "truncated", "illegal", "gaps"]
    return pa.RecordBatch.from_arrays([*columns, pa.array(gaps, pa.int64())], names)


# --- the grammar -------------------------------------------------------------------------


def _rewritten(sequences: pa.Array, rules: list[tuple[int, int]]) -> np.ndarray:
    """All sequences of a batch as symbols and rules, each closed by -1."""
    parts = [np.frombuffer(symbols.as_buffer(), np.uint8).astype(np.int32) for symbols in sequences]
    flat = np.concatenate([piece for part in parts for piece in (part, [-1])]).astype(np.int32)
    for place, (left, right) in enumerate(rules):
        at = np.flatnonzero((flat[:-1] == left) & (flat[1:] == right))
        if left == right and len(at):
            # In a row of equal symbols every second pair counts.
            row = np.cumsum(np.diff(at, prepend=at[0]) != 1)
            at = at[(at - at[np.searchsorted(row, row)]) % 2 == 0]
        flat[at] = MUST_GO + 1 + place
        flat = np.delete(flat, at + 1)
    return flat


def learn_rules(sequences: DataFrame) -> list[tuple[int, int]]:
    """Pairs of symbols that become one, most frequent first; rule k is symbol ``MUST_GO + 1 + k``.

    Every pass counts the pairs of all conversations and takes those that cannot overlap.
    """
    rules: list[tuple[int, int]] = []
    while len(rules) < MOST_RULES:

        def pairs(batches: Iterator[pa.RecordBatch], rules: list[tuple[int, int]] = list(rules)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = _rewritten(batch.column("symbols"), rules)
                    inner = (flat[:-1] >= 0) & (flat[1:] >= 0)
                    both = np.stack([flat[:-1][inner], flat[1:][inner]])
                    found, uses = np.unique(both, axis=1, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(uses)], ["left", "right", "uses"])

        counted = sequences.select("symbols").mapInArrow(pairs, "left int, right int, uses long").groupBy("left", "right")
        often = counted.agg(F.sum("uses").alias("uses")).where(F.col("uses") >= LEAST_USES)
        top = often.orderBy(F.desc("uses"), "left", "right").limit(RULES_A_PASS).collect()
        lefts, rights, size = set(), set(), len(rules)
        for row in top:
            if row.left not in rights and row.right not in lefts and (row.left != row.right or row.left not in lefts):
                lefts.add(row.left)
                rights.add(row.right)
                rules.append((row.left, row.right))
        if len(rules) == size:
            break
    return rules[:MOST_RULES]


# --- the cheapest repair -----------------------------------------------------------------
# States of the turn order: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.


def _before(one: Rope, other: Rope) -> bool:
    """Whether ``one`` spells the smaller text.  Shared parts are skipped without reading them."""
    left, right = [one], [other]
    while left and right:
        a, b = left.pop(), right.pop()
        if a is b:
            continue
        if isinstance(a, tuple):
            left += [a[1], a[0]]
            right.append(b)
        elif isinstance(b, tuple):
            right += [b[1], b[0]]
            left.append(a)
        else:
            size = min(len(a), len(b))
            if a[:size] != b[:size]:
                return a[:size] < b[:size]
            left += [a[size:]] if len(a) > size else []
            right += [b[size:]] if len(b) > size else []
    return bool(right)


def _joined(one: Rope, other: Rope) -> Rope:
    if isinstance(one, str) and isinstance(other, str) and len(one) + len(other) <= 32:
        return one + other
    return (one, other) if one and other else one or other


def spelled(rope: Rope) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left += [part[1], part[0]]
        else:
            out.append(part)
    return "".join(out)


def _better(one: tuple[int, Rope] | None, other: tuple[int, Rope]) -> bool:
    return one is None or other[0] < one[0] or (other[0] == one[0] and _before(other[1], one[1]))


def product(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest way through both; of equally cheap ones the first in ASCII order.

    Two ways of one price through the same turns never begin one another, so
    the better part always makes the better whole.
    """
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if first[i][k] is None:
                continue
            for j in range(4):
                if second[k][j] is not None:
                    way = (first[i][k][0] + second[k][j][0], _joined(first[i][k][1], second[k][j][1]))
                    if _better(out[i][j], way):
                        out[i][j] = way
    return out


def _inserts() -> Matrix:
    out: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in (0, 1, 3):
        out[i][2] = (INSERT, "I")
    out[2][3] = (INSERT, "I")
    for i in (0, 1):
        out[i][3] = (2 * INSERT, "II")
    return out


INSERTS = _inserts()


def _turn_matrix(symbol: int) -> Matrix:
    """What may happen to one turn, after any inserted ones."""
    out: Matrix = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if symbol != MUST_GO:
        role, more = symbol // 2, symbol % 2 * TRUNCATED
        for i, wanted in ((0, 1), (1, 1), (3, 1), (2, 2)):
            out[i][wanted + 1] = (KEEP + more, "K") if role == wanted else (REROLE + more, "R")
        if role == 0:
            out[0][1] = (KEEP + more, "K")
    return product(INSERTS, out)


class Grammar:
    """The matrices of all symbols and rules, built from the shortest to the longest."""

    def __init__(self, rules: tuple[tuple[int, int], ...]):
        self.rules = list(rules)
        self._matrices = [_turn_matrix(symbol) for symbol in range(MUST_GO + 1)]
        for left, right in rules:
            self._matrices.append(product(self._matrices[left], self._matrices[right]))

    def repair(self, sequences: pa.Array) -> tuple[list[int], list[str]]:
        """Price and edits of the cheapest repair of each sequence."""
        flat = _rewritten(sequences, self.rules)
        ends = np.flatnonzero(flat < 0)
        costs, audits, known = [], [], {}
        for a, b in zip([0, *ends[:-1] + 1], ends):
            key = flat[a:b].tobytes()
            if key not in known:
                known[key] = self._best(flat[a:b].tolist())
            costs.append(known[key][0])
            audits.append(known[key][1])
        return costs, audits

    def _best(self, symbols: list[int]) -> tuple[int, str]:
        ways: list[tuple[int, Rope] | None] = [(0, ""), None, None, None]
        for matrix in [*[self._matrices[symbol] for symbol in symbols], INSERTS]:
            after: list[tuple[int, Rope] | None] = [None] * 4
            for i, way in enumerate(ways):
                for j in range(4):
                    if way is not None and matrix[i][j] is not None:
                        longer = (way[0] + matrix[i][j][0], _joined(way[1], matrix[i][j][1]))
                        if _better(after[j], longer):
                            after[j] = longer
            ways = after
        best = ways[0] if ways[3] is None or not _better(ways[0], ways[3]) else ways[3]
        return best[0], spelled(best[1])


def _repaired_hashes(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Apply each conversation's edits to its turns, one turn at a time, and hash what they give."""
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "digest")
    edits = audits.select(
        "conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.col("audit").alias("text"), F.lit(0).cast("long").alias("digest"),
    )
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "part", "role", "text")]
            for conv, part, role, text in zip(*columns):
                if part:
                    current.take(role, text)
                else:
                    done += [current] if current else []
                    current = Repair(conv, text)
            if done:
                yield _hash_rows(done, batch.column("conv_id").type)
        if current:
            yield _hash_rows([current], batch.column("conv_id").type)

    ordered = edits.union(rows).repartition("conv_id").sortWithinPartitions(*_turn_order("part"))
    return ordered.select("conv_id", "part", "role", "text").mapInArrow(apply, f"conv_id {kind}, repaired_sha256 string")


class Repair:
    """A conversation under repair: its edits, and the hash of the turns so far."""

    def __init__(self, conv: object, edits: str):
        self.conv, self._edits, self._at = conv, edits, 0
        self._hash, self._last = hashlib.sha256(), ""

    def _add(self, role: str | None, text: str) -> None:
        role = role or ("assistant" if self._last == "u" else "user")
        self._hash.update((("\n" if self._last else "") + f"{role}:{text}").encode())
        self._last = role[:1]

    def _insert(self) -> None:
        while self._edits[self._at : self._at + 1] == "I":
            self._add(None, "")
            self._at += 1

    def take(self, role: str, text: str) -> None:
        self._insert()
        edit = self._edits[self._at]
        self._at += 1
        if edit != "D":
            self._add(role if edit == "K" else None, text)

    def digest(self) -> str:
        self._insert()
        return self._hash.hexdigest()


def _hash_rows(done: list[Repair], kind: pa.DataType) -> pa.RecordBatch:
    columns = [pa.array([each.conv for each in done], kind), pa.array([each.digest() for each in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "repaired_sha256"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest edits that make each conversation of ``turns`` well formed.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Well formed is
    an optional system turn, then user and assistant in turn, or nothing at
    all; roles count by their first letter.  Keeping a turn costs 0, changing
    its role 2, deleting it 3 and inserting an empty turn 2.  Blank turns, and
    turns whose role and text the conversation had before, must go.  A kept
    turn that does not end in ``.``, ``!`` or ``?`` costs 1.

    Returns one row per ``conv_id``: the faults (``gaps`` in the turn numbers,
    ``blank``, ``duplicate``, ``truncated``, and neighbours in ``illegal``
    order), ``cost``, ``audit`` (the edits' initials in order; of equally cheap
    ones the first in ASCII order) and ``repaired_sha256`` (of the repaired
    ``role:text`` lines).  Null roles and texts count as one space, a null
    ``turn`` comes first, and turns with one number are taken by role and text.
    Other columns play no part.  An empty table gives an empty one.

    A conversation of any length passes through as a stream; only its symbols
    and edits, one byte a turn, are ever held together.
    """
    filled = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")],
    ).withColumn("digest", F.xxhash64("text"))
    sequences = saved(_sequences(_stopped(filled)), "sequences")
    rules = tuple(learn_rules(sequences))
    names = [name for name in sequences.columns if name != "symbols"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = kept(Grammar, rules)
        for batch in batches:
            if batch.num_rows:
                costs, audits = grammar.repair(batch.column("symbols"))
                columns = [*[batch.column(name) for name in names], pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*names, "cost", "audit"])

    kinds = ", ".join(f"{name} {sequences.schema[name].dataType.simpleString()}" for name in names)
    repaired = saved(sequences.mapInArrow(repair, f"{kinds}, cost long, audit string"), "repairs")
    hashes = _repaired_hashes(filled, repaired).withColumnRenamed("conv_id", "_conv")
    return repaired.join(hashes, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
