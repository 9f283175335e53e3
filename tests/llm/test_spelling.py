"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from plenaria.llm.spelling import count_words, spelling_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _plain(words: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        if best and words[best] >= 5 * words[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {w: (n, len(near[w]), forms.get(w), words.get(forms.get(w)), root(w)) for w, n in words.items()}


def _found(spark, words: dict[str, int]) -> dict[str, tuple]:
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(table).collect()}


def test_equals_all_pairs_on_dense_words(spark):
    # Short words over three letters, one of them outside the first plane, have many neighbours and equal letters in a row.
    draw = random.Random(7)
    words = {"".join(draw.choice("abà\U0001d44e") for _ in range(draw.randint(1, 7))): 5 ** draw.randint(0, 6) for _ in range(250)}
    assert _found(spark, words) == _plain(words)


def test_long_words_and_chains(spark):
    long = "".join(random.Random(1).choice("xyz") for _ in range(3000))
    words = {long: 1000, long[:2900] + long[2901:]: 30, "q" + long: 200, long[:-2]: 1}
    words |= {"letter": 3125, "leter": 625, "leer": 125, "lee": 25, "le": 5, "e": 1}
    got = _found(spark, words)
    assert got == _plain(words)
    assert got["e"][4] == "letter"


def test_odd_rows(spark):
    table = spark.createDataFrame([("abc", 2), ("abc", 3), ("abcd", 30), (None, 4), ("", 9)], "word string, n long")
    got = {r.word: (r.n, r.form) for r in spelling_variants(table.selectExpr("*", "1 as id", "'x' as root")).collect()}
    assert got == {"abc": (5, "abcd"), "abcd": (30, None)}
    assert spelling_variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(table, times=1)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["École ÉCOLE école, don't x2y", None, "", "\u0143ord \u00c0\u00ff\u0100b " + "word " * 300_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = Counter()
    for text in texts:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        want.update(re.findall("[a-z\u00c0-\u00ff]+", plain))
    assert {r.word: r.n for r in count_words(table).collect()} == dict(want)
