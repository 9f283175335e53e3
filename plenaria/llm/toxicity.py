"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents, so the labelled tokens are derived first: words
and word beginnings that occur in toxic documents too often to be chance and
hardly ever in clean ones mark their tokens as toxic.  The field then learns
weights for words, word beginnings and the step from one token to the next.
Forward-backward gives each token's probability of standing in a toxic span.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import ByteHash, ascii_lower, hashed_shingles, mixed, text_bytes, text_slices, word_bounds
from plenaria.llm.samples import labelled_texts

FEATURES = 1 << 20
# Besides the whole word, its first bytes count: they catch other endings of a word.
BEGINNINGS = (4, 5, 6)
WINDOW = 64
MOST_WINDOWS = 6000

# ASCII letters and digits and all other letters stand in words.
_BETWEEN = np.ones(256, bool)
_BETWEEN[128:] = False
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False


@dataclass(frozen=True)
class Field:
    """Weights of a two-state field: per feature, for any token, and for the steps between states."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    steps: np.ndarray


def token_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every token, the rows' bounds in the tokens, and the tokens' byte bounds."""
    data, rows = text_bytes(texts)
    data = ascii_lower(data)
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    data[capital] += 32
    starts, ends, bounds = word_bounds(data, rows, _BETWEEN)
    hashes = ByteHash(data)
    found = np.empty((len(starts), 1 + len(BEGINNINGS)), np.int64)
    found[:, 0] = hashes.of(starts, ends) % np.uint64(FEATURES)
    for k, size in enumerate(BEGINNINGS, 1):
        salted = mixed(hashes.of(starts, np.minimum(ends, starts + size)) + np.uint64(size))
        found[:, k] = salted % np.uint64(FEATURES)
    return found, bounds, starts, ends


def _distinct_texts(sample: DataFrame) -> DataFrame:
    """One text of each group of copies, so that a copied text does not count as much evidence."""

    def family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, bounds = hashed_shingles(batch.column("text"), 3)
            least = [int(hashes[a].view(np.int64)) if b > a else 0 for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["text", "label", "family"])

    kinds = dict(sample.dtypes)
    tagged = sample.mapInArrow(family, f"text string, label {kinds['label']}, family long")
    return tagged.groupBy("family", "label").agg(F.min("text").alias("text")).select("text", "label")


def _marked_features(sample: DataFrame) -> np.ndarray:
    """Features whose presence in toxic texts cannot be chance, given all features that were tried."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, FEATURES), np.int32)
        for batch in text_slices(batches, "text"):
            found, bounds, *_ = token_features(batch.column("text"))
            for row, label in enumerate(batch.column("label").to_pylist()):
                seen[int(label), np.unique(found[bounds[row] : bounds[row + 1]])] += 1
        kept = np.flatnonzero(seen.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(kept), pa.array(seen[1, kept]), pa.array(seen[0, kept])], ["feature", "toxic", "clean"]
        )

    sizes = {int(row.label): row.n for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return np.zeros(0, np.int64)
    surprise = math.log((toxic + clean + 1) / toxic)
    totals = sample.mapInArrow(count, "feature long, toxic int, clean int").groupBy("feature")
    totals = totals.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    marked = totals.where((F.col("toxic") * surprise > math.log(FEATURES)) & (F.col("clean") <= 0.02 * F.col("toxic")))
    return np.array(sorted(row.feature for row in marked.select("feature").collect()), np.int64)


def _windows(sample: DataFrame, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled windows of tokens: a bounded number with toxic tokens and as many without.

    The last window of a text may be shorter.  Returns the tokens' features, which
    are toxic and which begin a window, all windows end to end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(FEATURES, bool)
        listed[marked] = True
        for batch in text_slices(batches, "text"):
            found, bounds, *_ = token_features(batch.column("text"))
            toxic = np.repeat(np.array(batch.column("label").to_pylist(), np.int64) == 1, np.diff(bounds))
            hits = listed[found].any(axis=1) & toxic
            rows = []
            for first, after in zip(bounds[:-1], bounds[1:]):
                for start in range(first, after, WINDOW):
                    here = slice(start, min(start + WINDOW, after))
                    rows.append((found[here].astype("<i4").tobytes(), hits[here].tobytes(), bool(hits[here].any())))
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.binary(), pa.binary(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["found", "hits", "any"])

    windows = sample.mapInArrow(cut, "found binary, hits binary, any boolean").withColumn("order", F.xxhash64("found"))
    chosen = [windows.where(F.col("any") == some).orderBy("order").limit(MOST_WINDOWS).collect() for some in (True, False)]
    rows = [row for part in chosen for row in part]
    features = np.frombuffer(b"".join(bytes(row.found) for row in rows), "<i4")
    hits = np.frombuffer(b"".join(bytes(row.hits) for row in rows), bool)
    starts = np.zeros(len(hits), bool)
    starts[np.cumsum([0, *(len(row.hits) for row in rows)])[:-1]] = True
    return features.reshape(-1, 1 + len(BEGINNINGS)), hits, starts


def fit_field(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_labelled: int = 20_000) -> Field:
    """Learn the field from at most ``most_labelled`` labelled documents.

    Without toxic labels, or if no word tells toxic from clean documents, the
    field finds nothing toxic.
    """
    sample = _distinct_texts(labelled_texts(docs, labels, label, most_labelled))
    marked = _marked_features(sample)
    found, hits, starts = _windows(sample, marked) if len(marked) else (None, np.zeros(0, bool), None)
    if not hits.any():
        return Field(np.zeros(0, np.int64), np.zeros(0, np.float32), -20.0, np.ones((2, 2)))
    return _trained(found, hits.astype(np.float64), starts)


def _trained(
    found: np.ndarray, hits: np.ndarray, starts: np.ndarray, rounds: int = 60, rate: float = 0.5, decay: float = 1e-4
) -> Field:
    """Maximise the likelihood of the labelled windows by adaptive gradient steps."""
    features, column = np.unique(found, return_inverse=True)
    column = column.reshape(found.shape)
    steps_seen, windows = np.zeros((2, 2)), int(starts.sum())
    inner = np.flatnonzero(~starts)
    np.add.at(steps_seen, (hits[inner - 1].astype(int), hits[inner].astype(int)), 1)
    steps = (steps_seen + 1) / (steps_seen + 1).sum(axis=1, keepdims=True)
    weights, bias = np.zeros(len(features)), math.log((hits.mean() + 1e-4) / (1 - hits.mean() + 1e-4))
    squares, bias_square = np.full(len(features), 1e-8), 1e-8
    for _ in range(rounds):
        chance = marginals(weights[column].sum(axis=-1) + bias, starts, steps)
        wrong = (hits - chance) / windows
        slope = np.bincount(column.ravel(), np.repeat(wrong, found.shape[-1]), len(features)) - decay * weights / windows
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        bias_square += wrong.sum() ** 2
        bias += rate * wrong.sum() / math.sqrt(bias_square)
    return Field(features, weights.astype(np.float32), float(bias), steps)


def _chain(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + d[t])`` from ``x[-1] = 1``.

    The steps are 2x2 matrices.  Lanes of consecutive steps are multiplied side
    by side, their products give every lane's first value, and a second pass
    fills the lanes.
    """
    n = len(a)
    lanes = max(1, math.isqrt(n))
    long = -(-n // lanes)
    parts = [np.pad(v, (0, lanes * long - n), constant_values=fill).reshape(lanes, long).T.copy() for v, fill in zip((a, b, c, d), (1, 0, 0, 1))]
    p, q, r, s = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for a, b, c, d in zip(*parts):
        p, q, r, s = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    x, first = 1.0, np.empty(lanes)
    for k, (p1, q1, r1, s1) in enumerate(zip(p.tolist(), q.tolist(), r.tolist(), s.tolist())):
        first[k] = x
        x = (p1 * x + q1) / (r1 * x + s1)
    out, x = np.empty((long, lanes)), first
    for k, (a, b, c, d) in enumerate(zip(*parts)):
        x = (a * x + b) / (c * x + d)
        out[k] = x
    return out.T.ravel()[:n]


def marginals(scores: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Each token's probability of the toxic state; ``starts`` marks the first tokens of sequences."""
    if not len(scores):
        return np.zeros(0)
    odds = np.exp(np.clip(scores, -30, 30))
    ((stay, enter), (leave, go_on)) = steps
    inner = ~starts
    forward = _chain(
        odds * np.where(inner, go_on, 0), odds * np.where(inner, enter, 1), np.where(inner, leave, 0), np.where(inner, stay, 1)
    )
    later, ahead = np.append(odds[1:], 1)[::-1], np.append(inner[1:], False)[::-1]
    backward = _chain(
        later * np.where(ahead, go_on, 0), np.where(ahead, leave, 1), later * np.where(ahead, enter, 0), np.where(ahead, stay, 1)
    )[::-1]
    both = forward * backward
    return both / (1 + both)


def score_toxicity(docs: DataFrame, field: Field) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` to every document.

    The score is the chance that at least one token is toxic; tokens under a
    tenth count as background.  ``toxic_spans`` lists runs of tokens more likely
    toxic than not, by character positions (``start``, ``end``) with their
    highest probability.  Null, empty and wordless texts score 0.  Only the
    text is looked at; other columns stay as they are.
    """
    names = docs.columns
    texts = docs.withColumn("text", F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        table[field.features] = field.weights
        for batch in text_slices(batches, "text"):
            column = batch.column("text")
            found, bounds, first, after = token_features(column)
            starts = np.zeros(len(found) + 1, bool)
            starts[bounds[:-1]] = True
            chance = marginals(table[found].sum(axis=1) + field.bias, starts[:-1], field.steps)
            likely = np.flatnonzero(chance >= 0.1)
            row = np.searchsorted(bounds, likely, "right") - 1
            clean = np.bincount(row, np.log1p(-np.minimum(chance[likely], 1 - 1e-12)), len(column))
            spans: list[list[dict[str, float]]] = [[] for _ in range(len(column))]
            _, rows = text_bytes(column)
            for at in np.unique(row[chance[likely] >= 0.5]):
                here = slice(bounds[at], bounds[at + 1])
                spans[at] = _spans(column[int(at)].as_py(), chance[here], first[here] - rows[at], after[here] - rows[at])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(-np.expm1(clean)), pa.array(spans, kind)], [*names, "score", "toxic_spans"]
            )

    schema = ", ".join(f"`{name}` {kind}" for name, kind in texts.dtypes)
    spans = "array<struct<start: long, end: long, score: double>>"
    return texts.mapInArrow(score, f"{schema}, score double, toxic_spans {spans}")


def _spans(text: str, chance: np.ndarray, first: np.ndarray, after: np.ndarray) -> list[dict[str, float]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], chance >= 0.5, [0]])))
    data, out, done, chars = text.encode(), [], 0, 0
    for a, b in zip(edges[::2], edges[1::2]):
        start = chars + len(data[done : first[a]].decode())
        chars, done = start + len(data[first[a] : after[b - 1]].decode()), after[b - 1]
        out.append({"start": start, "end": chars, "score": float(chance[a:b].max())})
    return out
