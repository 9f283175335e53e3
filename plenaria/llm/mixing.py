"""Mixing documents to target domain weights with soft membership.

A classifier learned from a labelled table says what share of each document's
words belongs to each domain.  Document rates are then fitted so that the
expected words of every domain, summed over the corpus, meet the targets.  Of
all such rates the fit finds those nearest to 1 by projected Newton steps, each
one distributed sum with a few numbers per pair of domains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.llm.batches import ByteHash, ascii_lower, saved, text_bytes, text_slices, word_bounds
from plenaria.llm.samples import labelled_texts

WORDS = 1 << 17


@dataclass(frozen=True)
class Domains:
    """Domain names and the chance of each hashed word in each domain; unseen words have none."""

    names: list[str]
    chances: np.ndarray


def _hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, rows = text_bytes(texts)
    data = ascii_lower(data)
    starts, ends, bounds = word_bounds(data, rows)
    return (ByteHash(data).of(starts, ends) % np.uint64(WORDS)).astype(np.int64), bounds


def fit_domains(docs: DataFrame, labels: DataFrame, domain: str, most_labelled: int = 20_000) -> Domains:
    """Learn word chances per domain from at most ``most_labelled`` rows of ``labels`` (``doc_id``, ``domain``)."""
    sample = labelled_texts(docs, labels, domain, most_labelled)
    names = sorted(row.label for row in sample.select("label").distinct().collect())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(names), WORDS), np.int64)
        for batch in text_slices(batches, "text"):
            words, bounds = _hashed_words(batch.column("text"))
            for row, label in enumerate(batch.column("label").to_pylist()):
                np.add.at(seen[names.index(label)], words[bounds[row] : bounds[row + 1]], 1)
        label, word = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(word), pa.array(seen[label, word])], ["label", "word", "n"])

    totals = sample.mapInArrow(count, "label long, word long, n long").groupBy("label", "word").agg(F.sum("n").alias("n"))
    counts = np.zeros((WORDS, max(1, len(names))))
    for row in totals.toLocalIterator():
        counts[row.word, row.label] = row.n
    known = counts.sum(axis=1) > 0
    chances = np.where(known[:, None], (counts + 0.01) / (counts.sum(axis=0) + 0.01 * WORDS), 0)
    return Domains(names, chances.astype(np.float32))


def domain_posteriors(docs: DataFrame, domains: Domains, rounds: int = 5) -> DataFrame:
    """``doc_id``, ``tokens`` (number of words) and ``posterior``, the share of each domain, per document.

    Texts without known words (null and empty ones too) belong to every domain alike.
    """
    k = len(domains.names)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, bounds = _hashed_words(batch.column("text"))
            row = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            chances = domains.chances[words]
            known = np.flatnonzero(chances.any(axis=1))
            chances, row = chances[known], row[known]
            share, found = np.full((batch.num_rows, k), 1 / max(1, k)), np.bincount(row, minlength=batch.num_rows)
            for _ in range(rounds):
                each = chances * share[row]
                each /= each.sum(axis=1, keepdims=True)
                for at in range(k):
                    sums = np.bincount(row, each[:, at], batch.num_rows)
                    share[found > 0, at] = sums[found > 0] / found[found > 0]
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * k, pa.array(share.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), lists], ["doc_id", "tokens", "posterior"]
            )

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return wanted.mapInArrow(predict, "doc_id long, tokens long, posterior array<double>")


def _rates(posterior: np.ndarray, pull: np.ndarray, least: float) -> np.ndarray:
    """Each document's rate, which depends only on its own posterior and the shared pull of every domain."""
    return np.maximum(least, 1 + posterior @ pull)


def fit_rates(
    posteriors: DataFrame, domains: Domains, weights: dict[str, float], least: float = 0.0, rounds: int = 100, close: float = 1e-3
) -> DataFrame:
    """Add ``rate`` to ``posteriors``: how often each document should stand in the mixture.

    ``weights`` names the target share of each domain; domains that the
    classifier does not know are left out and the rest is scaled to 1.  With
    ``least`` = 0 the mixture has as many words as the corpus.  With a higher
    ``least`` no document falls below that rate, the mixture grows as far as
    the targets need, and they apply among the domains that have a weight.
    Raises ``ValueError`` if the targets cannot be met to within ``close`` of
    the mixture.
    """
    k = len(domains.names)
    wanted = np.array([weights.get(name, 0.0) for name in domains.names], float)

    def sums(pulls: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every column of ``pulls``: distance of the rates from 1, words and squared words of the domains."""
        tries = pulls.shape[1]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((tries, 1 + k + k * k))
            for batch in batches:
                posterior = batch.column("posterior").flatten().to_numpy().reshape(-1, k)
                tokens = batch.column("tokens").to_numpy()
                weighted = posterior * tokens[:, None]
                for at in range(tries):
                    pulled, rates = posterior @ pulls[:, at], _rates(posterior, pulls[:, at], least)
                    total[at, 0] += tokens @ (rates * pulled - (rates - 1) ** 2 / 2)
                    total[at, 1 : 1 + k] += rates @ weighted
                    free = 1 + pulled >= least
                    total[at, 1 + k :] += (weighted[free].T @ posterior[free]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

        parts = posteriors.select("tokens", "posterior").mapInArrow(add, "at long, total double")
        out = np.zeros(tries * (1 + k + k * k))
        for row in parts.groupBy("at").agg(F.sum("total").alias("total")).collect():
            out[row.at] = row.total
        out = out.reshape(tries, -1)
        return out[:, 0], out[:, 1 : 1 + k], out[:, 1 + k :].reshape(tries, k, k)

    pull = np.zeros(k)
    values, words, squares = sums(pull[:, None]) if k else (np.zeros(1), np.zeros((1, 0)), np.zeros((1, 0, 0)))
    own = squares[0].sum(axis=1)
    if own.sum() > 0 and (wanted * own).sum() > 0:
        wanted = np.where(own > 0, wanted, 0) / wanted[own > 0].sum()
        if least <= 0:
            ways, target = np.eye(k), own.sum() * wanted
        else:
            # Pulls that leave the size of the mixture open.
            named = np.flatnonzero(wanted)
            ways, target = np.zeros((k, len(named) - 1)), np.zeros(k)
            ways[named] = np.linalg.svd(wanted[None, named])[2][1:].T
        best = 0
        for _ in range(rounds):
            here = words[best]
            off = here - target if least <= 0 else np.where(wanted > 0, here - here[wanted > 0].sum() * wanted, 0)
            if np.abs(off).max() <= close * here.sum():
                break
            slope, curve = ways.T @ (here - target), ways.T @ squares[best] @ ways
            curve += 1e-9 * own.sum() * np.eye(len(slope))
            # All lengths of the step are tried in one pass.
            tries = pull[:, None] - np.outer(ways @ np.linalg.solve(curve, slope), 4.0 ** -np.arange(12))
            values, words, squares = sums(tries)
            best = int(np.argmin(values - target @ tries))
            pull = tries[:, best]
        else:
            shares = dict(zip(domains.names, (words[best] / words[best].sum()).round(4).tolist()))
            raise ValueError(f"the documents cannot be mixed to the target weights; the nearest shares found are {shares}")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posterior = batch.column("posterior").flatten().to_numpy().reshape(-1, max(1, k))
            rates = _rates(posterior, pull, least) if k else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates)], [*batch.schema.names, "rate"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in posteriors.dtypes)
    return posteriors.mapInArrow(rate, f"{schema}, rate double")


def mixture_rates(
    docs: DataFrame, labels: DataFrame, domain: str, weights: dict[str, float], least: float = 0.0
) -> DataFrame:
    """Per document: ``doc_id``, ``tokens``, ``domains`` (name to share), ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a hash of the id, so that the
    expected number of copies equals the rate.  Repeated rows get equal
    results; a null ``doc_id`` is treated like any other.  An empty table gives
    an empty result.
    """
    domains = fit_domains(docs, labels, domain)
    rates = fit_rates(saved(domain_posteriors(docs, domains), "posteriors"), domains, weights, least)
    names = F.array(*[F.lit(name).cast("string") for name in domains.names]).cast("array<string>")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return rates.select(
        "doc_id",
        "tokens",
        F.map_from_arrays(names, "posterior").alias("domains"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def mixed_documents(
    docs: DataFrame, labels: DataFrame, domain: str, weights: dict[str, float], least: float = 0.0
) -> DataFrame:
    """The documents of the mixture: each row as often as its ``copies`` say, all columns as they were."""
    copies = mixture_rates(docs, labels, domain, weights, least).select(F.col("doc_id").alias("_id"), "copies").distinct()
    joined = docs.join(copies, docs.doc_id.cast("long").eqNullSafe(copies["_id"])).where("copies > 0")
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return joined.withColumn("_copy", repeats).select(*[docs[name] for name in docs.columns])
