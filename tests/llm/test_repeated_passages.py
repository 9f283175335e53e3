"""Removal of repeated passages against a plain search through all earlier documents."""

import random

import pytest

from plenaria.llm.repeated_passages import remove_repeated_passages


def _plain(texts: dict[int, str], least: int) -> dict[int, str]:
    """Keep the words that are in no run of ``least`` words that an earlier document has."""
    known, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        runs = [tuple(words[k : k + least]) for k in range(len(words) - least + 1)]
        gone = {k + step for k, run in enumerate(runs) if run in known for step in range(least)}
        out[doc_id] = " ".join(word for k, word in enumerate(words) if k not in gone)
        known.update(runs)
    return out


@pytest.mark.parametrize("least", [6, 25, 40])
def test_equals_plain_search(spark, least):
    draw = random.Random(least)
    words = [a + b for a in "bcdfg" for b in ("a", "e", "i", "on", "ur")] + ["x"]

    def prose(size):
        return " ".join(draw.choices(words, k=size))

    # Passages around the least length, edited copies, exact copies and a passage that most documents hold.
    passages = [prose(draw.randint(least - 2, least + 30)) for _ in range(12)]
    texts = [" ".join([prose(draw.randint(0, 60)), draw.choice(passages), prose(9), draw.choice(passages)]) for _ in range(60)]
    for text in texts[:15]:
        edited = text.split()
        edited[draw.randrange(len(edited))] = "edited"
        texts += [" ".join(edited), text]
    texts += ["x " * 70, prose(3), prose(3), "y " + "x " * 60] + [f"{prose(5)} {passages[0]}" for _ in range(40)]
    ids = draw.sample(range(1000), len(texts))
    frame = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(5)
    found = {row.doc_id: " ".join(row.text.split()) for row in remove_repeated_passages(frame, least).collect()}
    assert found == _plain(dict(zip(ids, texts)), least)
