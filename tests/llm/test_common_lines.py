"""Removal of lines that many documents share, against a plain Python version."""

from collections import Counter

from plenaria.llm.common_lines import HEAVY, LineRuns, remove_common_lines

BLANKS = " \t\n\x0b\f\r"


def _key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def _plain(texts: list[str | None], least: int, least_chars: int = 1) -> list[tuple[str | None, int, int]]:
    held = Counter(key for text in texts for key in {_key(line) for line in (text or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        rest = [line for line in lines if len(_key(line)) < least_chars or held[_key(line)] < least]
        out.append((None if text is None else "\n".join(rest), len(lines), len(lines) - len(rest)))
    return out


TEXTS = [
    "Home | About\nFirst text.\n\n  home | ABOUT\t",
    "\x0bHOME | about\nSecond text.\n",
    "home | about",
    "É common\nÉ Common \n\u00a0home | about",
    "é common\nÉ COMMON",
    "É common",
    None,
    "",
    "\n\n",
    "same\nall",
    "same\nall",
    "same\nall",
]


def test_equals_plain_version_with_odd_rows(spark):
    rows = [(None if k == 2 else k, text, "x", "y") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, place string")
    for least, chars in ((3, 1), (2, 8), (1, 1)):
        runs = LineRuns(spark, least, chars)
        runs.add(docs)
        out = runs.strip(docs)
        assert out.columns == ["doc_id", "text", "place", "n_lines", "n_dropped"]
        got = sorted(((-1 if r.doc_id is None else r.doc_id), r.text, r.n_lines, r.n_dropped, r.place) for r in out.collect())
        want = [((-1 if k == 2 else k), *row, "y") for k, row in enumerate(_plain(TEXTS, least, chars))]
        assert got == sorted(want)


def test_counts_add_up_over_many_batches_and_levels(spark):
    # Each line stands in as many documents as its number; none reaches six within one batch.
    texts = [f"line {n}\nonly in {n} {k}" for n in range(1, 9) for k in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in remove_common_lines(docs, least_documents=6, batches=9).collect()}
    assert got == {k: row[0] for k, row in enumerate(_plain(texts, 6))}


def test_frequent_line_in_a_later_batch(spark):
    runs = LineRuns(spark, 2)
    early = spark.createDataFrame([(k, "menu") for k in range(3)], "doc_id long, text string")
    late = spark.range(HEAVY + 500).selectExpr("id + 10 as doc_id", "'menu' as text")
    runs.add(early)
    runs.add(late)
    assert runs.common().first().documents == HEAVY + 503
    assert runs.strip(late).where("n_dropped = 1 and text = ''").count() == HEAVY + 500


def test_empty_table(spark):
    assert remove_common_lines(spark.createDataFrame([], "doc_id long, text string"), batches=1).count() == 0
