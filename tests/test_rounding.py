"""Rates round as Python's round(p / t, 2) does, ties included."""

from pyspark.sql import functions as F

from plenaria.functions.rounding import POW2_MOD25, js_whole_percent, rate, rate_hundredths


def python_round_hundredths(p: int, t: int) -> int:
    """Pure-Python mirror of :func:`rate_hundredths`."""
    k, r = divmod(100 * p, t)
    if 2 * r != t:
        return k + (1 if 2 * r > t else 0)
    n = 2 * k + 1
    if n % 25 == 0:
        return k + (k % 2)
    top_bit = n.bit_length() - 1
    e = top_bit - 4 - (1 if 16 * n < 25 << top_bit else 0)
    return k + (1 if (n % 25) * POW2_MOD25[(52 - e) % 20] % 25 >= 13 else 0)


def test_named_ties(spark):
    pairs = [(1, 8), (1, 40), (3, 40), (23, 40), (99, 200), (0, 7), (7, 7), (3, 8), (5, 8), (7, 8)]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r[0] for r in df.select(rate("p", "t")).collect()]
    assert got == [round(p / t, 2) for p, t in pairs]
    assert got[:5] == [0.12, 0.03, 0.07, 0.57, 0.49]


def test_grid_matches_python(spark):
    grid = spark.range(1, 301).select(
        F.col("id").alias("t"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("id") * 3)).alias("p")
    )
    rows = grid.select("p", "t", rate_hundredths("p", "t").alias("h")).collect()
    assert len(rows) > 100_000
    bad = [(r.p, r.t) for r in rows if r.h != round(round(r.p / r.t, 2) * 100)]
    assert not bad


def test_exact_ties_far_above_one(spark):
    # t = 200 v and p = v (2k + 1) make every pair an exact tie at k hundredths.
    ties = spark.range(0, 40_000, 3).select(
        F.col("id").alias("k"), F.explode(F.array(*[F.lit(v) for v in (1, 7, 1000, 98765)])).alias("v")
    ).select((F.col("v") * (F.col("k") * 2 + 1)).alias("p"), (F.col("v") * 200).alias("t"))
    rows = ties.select("p", "t", rate_hundredths("p", "t").alias("h")).collect()
    bad = [(r.p, r.t) for r in rows if r.h != round(round(r.p / r.t, 2) * 100)]
    assert not bad


def test_python_mirror_matches_round():
    for t in range(1, 400):
        for p in range(0, 2 * t + 1):
            assert python_round_hundredths(p, t) == round(round(p / t, 2) * 100)


def test_empty_denominator_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "p long, t long")
    assert df.select(rate("p", "t")).first()[0] is None


def test_chart_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8)], "p long, t long")
    assert df.select(js_whole_percent("p", "t")).first()[0] == 13
    assert df.select(F.round(rate("p", "t") * 100).cast("int")).first()[0] == 12
