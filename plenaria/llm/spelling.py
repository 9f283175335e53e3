"""Groups of spelling variants: words one edit apart, found on a relational trie.

The vocabulary's trie is a table of edges between prefixes.  A search is a row
(word, position, node, edits), and each level joins all searches with the edges
at once.  An edit is tried only in a word's second half, where the trie has few
branches; a second trie of reversed words covers edits in the first half.  After
the edit the rest must match exactly, so edges of 1, 2, 4, ... letters lead to
its end in few levels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import ByteHash, saved, text_slices

# Runs of the letters A-Z, a-z and U+00C0 to U+00FF, in UTF-8 and after lower-casing A-Z.
RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_PIECE = 1 << 20
MOST_COUNTED = 200_000


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts (``word``, ``n``).

    Words are the longest runs of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z
    lower-cased.  Null texts hold no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                for piece in _pieces((text or "").encode().lower()):
                    total.update(RUNS.findall(piece))
            if len(total) > MOST_COUNTED:
                yield _counted(total)
                total.clear()
        yield _counted(total)

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _pieces(text: bytes) -> Iterator[bytes]:
    """Cut a very long text before spaces."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _counted(total: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([word.decode() for word in total], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], ["word", "n"])


class _Words:
    """Hashes of any part of the words of a batch, read forwards or backwards."""

    def __init__(self, words: list[str], backwards: bool):
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        self.sizes = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        if backwards:
            place = np.arange(len(letters)) - np.repeat(self.starts, self.sizes)
            letters = letters[np.repeat(self.starts + self.sizes - 1, self.sizes) - place]
        self.letters, self._hash = letters, ByteHash(letters)

    def positions(self, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word and position for every position from ``first`` to the word's end, the end included."""
        many = self.sizes - first + 1
        word = np.repeat(np.arange(len(many)), many)
        return word, np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many) + first[word]

    def part(self, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._hash.of(self.starts[word] + start, self.starts[word] + end).view(np.int64)

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The letter's code, 0 at the word's end."""
        inside = at < self.sizes[word]
        return np.where(inside, self.letters[np.where(inside, self.starts[word] + at, 0)], 0).astype(np.int32)


def _edges(words: DataFrame, backwards: bool) -> DataFrame:
    """Edges of the trie: from ``node`` over the letters ``step`` to ``child``.

    ``letter`` is set on edges of one letter.  Nodes that no search reaches before its edit are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word"):
            words = _Words(batch.column("word").to_pylist(), backwards)
            word, at = words.positions(np.maximum(0, (words.sizes - 1) // 2))
            node, size = words.part(word, np.zeros_like(at), at), 1
            while True:
                reached = at + size <= words.sizes[word]
                if not reached.any():
                    break
                word, at, node = word[reached], at[reached], node[reached]
                letter = words.letter(word, at) if size == 1 else np.zeros(len(at), np.int32)
                found = [node, words.part(word, at, at + size), words.part(word, np.zeros_like(at), at + size), letter]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["node", "step", "child", "letter"])
                size *= 2

    return words.select("word").mapInArrow(cut, "node long, step long, child long, letter int").distinct()


def _searches(words: DataFrame, backwards: bool) -> DataFrame:
    """All searches before their edit, at every position of a word's second half.

    ``letter`` comes next in the word, ``rest`` holds the steps that lead from here to the word's end,
    ``after`` those from the next letter on, and ``last`` says whether the next letter differs from the one after it.
    """

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word"):
            words = _Words(batch.column("word").to_pylist(), backwards)
            word, at = words.positions(words.sizes // 2)
            letter, ends = words.letter(word, at), words.sizes[word]
            columns = [
                batch.column("id").take(pa.array(word)),
                pa.array(words.part(word, np.zeros_like(at), at)),
                pa.array(letter),
                pa.array(letter != words.letter(word, at + 1)),
                _steps(words, word, at, ends),
                _steps(words, word, np.minimum(at + 1, ends), ends),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "node", "letter", "last", "rest", "after"])

    kind = "id long, node long, letter int, last boolean, rest array<long>, after array<long>"
    return words.select("id", "word").mapInArrow(start, kind)


def _steps(words: _Words, word: np.ndarray, at: np.ndarray, end: np.ndarray) -> pa.Array:
    """Cut each rest into steps whose lengths are falling powers of two."""
    row, steps, left = [], [], end - at
    for power in reversed(range(int(left.max(initial=0)).bit_length())):
        some = np.flatnonzero(left >> power & 1)
        row.append(some)
        steps.append(words.part(word[some], at[some], at[some] + (1 << power)))
        at = at + ((left >> power & 1) << power)
    rows = np.concatenate(row) if row else np.zeros(0, np.int64)
    order = np.argsort(rows, kind="stable")
    bounds = np.searchsorted(rows[order], np.arange(len(left) + 1))
    values = np.concatenate(steps)[order] if steps else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int64()))


def _named(words: DataFrame) -> DataFrame:
    """Give each word the nodes at which it ends in both tries."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "word"):
            ends = []
            for backwards in (False, True):
                words = _Words(batch.column("word").to_pylist(), backwards)
                each = np.arange(len(words.sizes))
                ends.append(pa.array(words.part(each, np.zeros_like(each), words.sizes)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *ends], ["word", "n", "id", "back"])

    return words.select("word", "n").mapInArrow(name, "word string, n long, id long, back long")


def _late_edits(words: DataFrame, backwards: bool) -> DataFrame:
    """Each word's ``id`` with the last ``node`` of every prefix one edit in its second half away."""
    edges = saved(_edges(words, backwards), "trie-edges")
    searches = saved(_searches(words, backwards), "searches")
    single = edges.where("letter != 0").select("node", "child", F.col("letter").alias("next"))
    # Another letter stands instead of the next one, or before it.
    rests = F.when(F.col("letter") != 0, F.array("rest", "after")).otherwise(F.array("rest"))
    other = searches.join(single, "node").where("next != letter").select("id", F.col("child").alias("node"), F.explode(rests).alias("rest"))
    # The next letter is missing; of equal letters in a row, the last.
    frontier = other.union(searches.where("letter != 0 and last").select("id", "node", F.col("after").alias("rest")))
    ended = []
    while True:
        frontier = saved(frontier, "frontier")
        ended.append(frontier.where("size(rest) = 0").select("id", "node"))
        going = frontier.where("size(rest) > 0")
        if going.isEmpty():
            return reduce(DataFrame.union, ended)
        going = going.select("id", "node", F.get("rest", F.lit(0)).alias("step"), F.expr("slice(rest, 2, size(rest))").alias("rest"))
        frontier = going.join(edges, ["node", "step"]).select("id", F.col("child").alias("node"), "rest")


def one_edit_pairs(named: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one letter inserted, deleted or replaced, as ``id`` and ``near``."""
    forwards = _late_edits(named, False).join(named.select(F.col("id").alias("node"), F.col("id").alias("near")), "node")
    backwards = _late_edits(named, True).join(named.select(F.col("back").alias("node"), F.col("id").alias("near")), "node")
    return forwards.select("id", "near").union(backwards.select("id", "near")).distinct()


def _last_forms(links: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``id`` to its end; each round doubles the distance."""
    links = saved(links, "forms")
    while True:
        further = links.select(F.col("id").alias("form"), F.col("form").alias("further"))
        step = links.join(further, "form", "left")
        moved = saved(step.select("id", F.coalesce("further", "form").alias("form"), F.col("further").isNotNull().alias("moved")), "forms")
        if moved.where("moved").isEmpty():
            return moved.select("id", "form")
        links = moved.select("id", "form")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Group the words of a vocabulary (``word``, ``n``) that look like misspellings of others.

    Two words are near if one inserted, deleted or replaced letter tells them
    apart.  A word's ``form`` is its most frequent near word (of several, the
    first in code-point order) if that occurs at least ``times`` times as often
    as the word, and ``root`` is where the chain of forms ends, the word itself
    if it has none.  ``n_near`` counts near words and ``form_n`` is the form's
    ``n``.  Repeated rows of a word are added up; null and empty words are left
    out.  Words are told apart by 64-bit hashes.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or two words could be each other's form")
    summed = words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    named = saved(_named(summed), "vocabulary")
    pairs = one_edit_pairs(named)
    others = named.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), "word", "id").alias("other"))
    best = pairs.join(others, "near").groupBy("id").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    often = -F.col("best.less") >= times * F.col("n")
    judged = named.join(best, "id", "left").select(
        "id",
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.word")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n"),
        F.when(often, F.col("best.id")).alias("form_id"),
    )
    judged = saved(judged, "near-words")
    roots = _last_forms(judged.where("form_id is not null").select("id", F.col("form_id").alias("form")))
    roots = roots.join(named.select(F.col("id").alias("form"), F.col("word").alias("root")), "form").select("id", "root")
    joined = judged.join(roots, "id", "left")
    return joined.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
