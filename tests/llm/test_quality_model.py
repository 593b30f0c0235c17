"""The quality model on documents that it hasn't seen. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from orderlens.llm import quality_model


def made(rng: random.Random, good: bool) -> str:
    vocabulary = "the river runs past a quiet town and its old mill where people meet to talk about rain".split()
    if good:
        return " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(20, 200))) + "."
    if rng.random() < 0.5:
        return " ".join([rng.choice(vocabulary)] * rng.randrange(20, 80))
    return " ".join(rng.choice(vocabulary) + rng.choice(["***", "###", "$$$"]) for _ in range(rng.randrange(20, 200)))


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(7)
    good = [rng.random() < 0.7 for _ in range(900)]
    rows = [(i, made(rng, g), "own") for i, g in enumerate(good)] + [(None, None, None), (900, "", "x"), (901, "word " * 200_000, "x"), (0, "again", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, words string")
    labels = [(i, int(g)) for i, g in enumerate(good[:600])] + [(None, 1), (5, None), (6, 7), (10**9, 1), (0, int(good[0]))]
    found = quality_model.scored(documents, spark.createDataFrame(labels, "doc_id long, label int"))
    rows = found.collect()
    assert found.columns == ["doc_id", "score"] and len(rows) == 904 and all(0 <= r.score <= 1 for r in rows)
    scores = {r.doc_id: r.score for r in rows if r.doc_id != 0}
    right = [(scores[i] >= 0.5) == good[i] for i in range(600, 900)]
    assert sum(right) >= 285
    # Calibrated: the mean score of unseen documents is near their share of good ones.
    assert abs(np.mean([scores[i] for i in range(600, 900)]) - np.mean(good[600:])) < 0.05


def test_no_labels_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in quality_model.scored(documents, labels).collect()] == [0.5, 0.5]
    assert quality_model.scored(documents.limit(0), labels).collect() == []


def test_neighbour_sums_equal_a_loop():
    rng = np.random.default_rng(2)
    texts = [rng.integers(1, 9, n).astype(np.uint16) for n in (0, 1, 2, 30)]
    sums = np.zeros((quality_model.WORDS, quality_model.WIDTH), np.int64)
    for text in texts:
        for i, word in enumerate(text):
            for other in [*text[max(i - 2, 0) : i], *text[i + 1 : i + 3]]:
                sums[word, quality_model._PLUS[other]] += 1
                sums[word, quality_model._MINUS[other]] -= 1
    assert (quality_model.neighbour_sums(texts).reshape(sums.shape) == sums).all()
