"""Fingerprints of long texts, and of edited copies against a plain Python version."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from plenaria.llm import fingerprints


def test_long_texts_without_a_common_word_are_not_alike():
    texts = [" ".join(f"{name}{k}" for k in range(size)) for name, size in (("a", 50_000), ("b", 50_000), ("c", 90_000))]
    one, two, three = fingerprints.fingerprints(pa.array(texts))
    assert max((one == two).mean(), (one == three).mean()) <= 0.01
    half = " ".join(texts[0].split()[:25_000] + texts[1].split()[:25_000])
    again = fingerprints.fingerprints(pa.array([half, texts[2]]))
    assert abs((again[0] == one).mean() - 1 / 3) < 0.15
    assert (again[1] == three).all()


def test_samples_do_not_depend_on_what_a_worker_met_before():
    draw = random.Random(1)
    texts = [" ".join(draw.choices([f"w{k}" for k in range(400)], k=draw.randint(1, 900))) for _ in range(20)]
    first = fingerprints.fingerprints(pa.array(texts))
    fingerprints.fingerprints(pa.array([" ".join(f"other{k}" for k in range(70_000))]))
    assert (np.stack([fingerprints.fingerprints(pa.array([text]))[0] for text in texts]) == first).all()


def test_edited_copies_equal_plain_version(spark):
    draw = random.Random(3)
    texts = {k * 7: " ".join(draw.choices("one two três four fünf six".split(), k=draw.randint(0, 40))) for k in range(50)}
    texts |= {8: None, 9: "", 700: "short", 701: texts[7], 702: texts[7]}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    found = {row.doc_id: row for row in fingerprints.edited_fingerprints(frame).collect()}
    ids = sorted(texts, reverse=True)
    for at, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        plain, changed, after = fingerprints.fingerprints(pa.array([text, edited, following]))
        row = found.pop(doc_id)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (plain.tobytes().hex(), changed.tobytes().hex())
        assert (row.near_edited, row.near_next) == ((plain == changed).mean(), (plain == after).mean())
    assert not found


def test_tables_of_one_row_and_none(spark):
    frame = spark.createDataFrame([(5, "a b c d")], "doc_id long, text string")
    (row,) = fingerprints.edited_fingerprints(frame).collect()
    assert row.edited_sha256 == hashlib.sha256(b"a b a b").hexdigest() and row.near_next == 1.0
    assert fingerprints.edited_fingerprints(frame.limit(0)).count() == 0
