"""Scoring text quality with word vectors from random indexing and a small neural network.

Every word has a random index vector: a one, a minus one and zeros. The sum of
the index vectors of a word's neighbours over the whole corpus is its word
vector, so words used alike have vectors alike. Words share ``WORDS`` places by
their hash, which bounds the table whatever the vocabulary. A document's
vectors are pooled, and a network of two layers, trained on labelled
documents, turns the pool into a probability. A temperature set on documents
that the training hasn't seen keeps it from being too sure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Memo, import_on_workers, saved

WORDS, WIDTH = 1 << 15, 64
REACH = 2  # neighbours on either side
CHUNK = 64  # words whose vectors travel in one row
DOCUMENTS = 50_000  # documents that one task sums up, so that tables stay small beside the texts
SAMPLE = 20_000  # labelled documents to learn from
HIDDEN, PASSES, STEP = 32, 40, 1e-3

EDGES = re.compile(r"^([^\w]*)(.*?)([^\w]*)$", re.DOTALL)

_random = np.random.default_rng(11)
_PLUS = _random.integers(0, WIDTH, WORDS)
_MINUS = (_PLUS + _random.integers(1, WIDTH, WORDS)) % WIDTH


def places(word: str) -> int:
    """The places of a word and of the punctuation around it, 16 bits each; 0 stands for nothing."""
    before, core, after = EDGES.match(word).groups()
    place = lambda part: xxhash.xxh3_64_intdigest(part) % (WORDS - 1) + 1 if part else 0
    return place(core) | place(before + after) << 16


known = Memo(places, 400_000)


def places_in(text: str | None) -> np.ndarray:
    words = (text or "").split()
    found = np.fromiter(map(known.__getitem__, words), "<u4", len(words)).view("<u2")
    return found[found > 0]


def word_places(text: Column) -> Column:
    """The places of a text's words and punctuation, as unsigned 16-bit numbers; none for a null text."""

    @F.arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([places_in(t.as_py()).tobytes() for t in batch], pa.binary())

    return read(text)


def neighbour_sums(texts: list[np.ndarray]) -> np.ndarray:
    """For each word, the sum of its neighbours' index vectors."""
    apart = np.zeros(REACH, np.uint16)
    flat = np.concatenate([part for text in texts for part in (text, apart)])
    row = flat.astype(np.int64) * WIDTH
    word = flat > 0
    sums = np.zeros(WORDS * WIDTH, np.int64)
    for off in range(1, REACH + 1):
        both = np.flatnonzero(word[off:] & word[:-off])
        for own, other in ((both, both + off), (both + off, both)):
            sums += np.bincount(row[own] + _PLUS[flat[other]], minlength=len(sums))
            sums -= np.bincount(row[own] + _MINUS[flat[other]], minlength=len(sums))
    return sums.reshape(-1, CHUNK * WIDTH)


def word_vectors(read: DataFrame) -> np.ndarray:
    """The vectors of all words, each of length 1, from the ``words`` of every document.

    The table has ``WORDS * WIDTH`` numbers, whatever the corpus.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((WORDS // CHUNK, CHUNK * WIDTH), np.int64)
        for batch in batches:
            texts = [np.frombuffer(w.as_py(), "<u2") for w in batch.column("words")]
            for i in range(0, len(texts), 2048):
                sums += neighbour_sums(texts[i : i + 2048])
        yield from rows(dict(enumerate(sums)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column("chunk").to_pylist(), batch.column("sums"), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part.as_py(), np.int64)
        yield from rows(sums)

    def rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        used = [chunk for chunk, part in sums.items() if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([sums[chunk].tobytes() for chunk in used], pa.binary())], ["chunk", "sums"])

    schema = "chunk int, sums binary"
    parts = read.select("words").coalesce(read.count() // DOCUMENTS + 1).mapInArrow(add, schema)
    table = np.zeros((WORDS // CHUNK, CHUNK * WIDTH))
    for row in parts.repartition("chunk").mapInArrow(merge, schema).collect():  # the table itself, of fixed size
        table[row.chunk] = np.frombuffer(row.sums, np.int64)
    table = table.reshape(WORDS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1.0)).astype(np.float32)


def pooled(words: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of a document's word vectors, how alike neighbours are, and the number of words on a logarithmic scale."""
    if not len(words):
        return np.zeros(2 * WIDTH + 2, np.float32)
    own = vectors.take(words, axis=0)
    mean = np.full(len(own), 1 / len(own), np.float32) @ own
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", own, own) / len(own) - mean**2, 0))
    alike = np.vdot(own[1:], own[:-1]) / max(len(own) - 1, 1)
    return np.concatenate([mean, spread, [alike, np.log1p(len(own))]]).astype(np.float32)


class Network(NamedTuple):
    """Scaling of the inputs, two layers, and the temperature that divides the result."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def log_odds(self, pools: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, outer_bias = self.layers
        return np.maximum((pools - self.centre) / self.scale @ inner + inner_bias, 0) @ outer + outer_bias

    def probability(self, pools: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(pools) / self.temperature, -30, 30)))


def trained(pools: np.ndarray, labels: np.ndarray, seed: int = 3) -> Network:
    """The network fitted to labels 0 and 1; a fifth of the rows only sets the temperature.

    Without rows the probability is a half for any document.
    """
    random = np.random.default_rng(seed)
    width = 2 * WIDTH + 2
    layers = [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    if not len(pools):
        return Network(np.zeros(width), np.ones(width), tuple(layers), 1.0)
    order = random.permutation(len(pools))
    unseen, seen = order[: len(order) // 5], order[len(order) // 5 :]
    centre, scale = pools[seen].mean(axis=0), pools[seen].std(axis=0) + 1e-3
    inputs = (pools - centre) / scale
    means, squares, steps = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(PASSES):
        random.shuffle(seen)
        for i in range(0, len(seen), 128):
            rows = seen[i : i + 128]
            steps += 1
            hidden = np.maximum(inputs[rows] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -30, 30))) - labels[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = inputs[rows].T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)
            for layer, slope, mean, square in zip(layers, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                layer -= STEP * mean / (1 - 0.9**steps) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-8)
    network = Network(centre, scale, tuple(layers), 1.0)
    if not len(unseen):
        return network
    signed = network.log_odds(pools[unseen]) * (2 * labels[unseen] - 1)
    loss = lambda temperature: np.logaddexp(0, -signed / temperature).mean()
    return network._replace(temperature=float(min(np.geomspace(0.25, 16, 97), key=loss)))


def labelled_pools(read: DataFrame, labels: DataFrame, vectors: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Pools and labels of about ``sample`` labelled documents, chosen by a hash of doc_id."""
    usable = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    share = min(1.0, sample / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    own = read.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("label").alias("label"), F.min("words").alias("words"))
    shared = read.sparkSession.sparkContext.broadcast(vectors)

    @F.arrow_udf("binary")
    def pool(words: pa.Array) -> pa.Array:
        return pa.array([pooled(np.frombuffer(w.as_py(), "<u2"), shared.value).tobytes() for w in words], pa.binary())

    rows = sorted(own.select("doc_id", "label", pool("words").alias("pool")).collect())  # bounded by the sample
    pools = np.frombuffer(b"".join(r.pool for r in rows), np.float32).reshape(len(rows), 2 * WIDTH + 2)
    return pools.astype(float), np.array([r.label for r in rows], float)


def scored(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for each row of ``documents`` (doc_id, text).

    ``labels`` has doc_id and ``label``, 0 or 1; other labels and those of no
    document are left out, and of several for one document the smallest counts.
    Only the text decides a score. Word vectors come from all of ``documents``,
    the network from about ``sample`` labelled ones. Null texts are scored as
    empty ones, and without any labels all scores are 0.5.
    """
    import_on_workers(documents.sparkSession)
    read = saved(documents.select("doc_id", word_places(F.col("text")).alias("words")))
    vectors = word_vectors(read)
    network = trained(*labelled_pools(read, labels, vectors, sample))
    shared = documents.sparkSession.sparkContext.broadcast((vectors, network))

    @F.arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        vectors, network = shared.value
        pools = np.array([pooled(np.frombuffer(w.as_py(), "<u2"), vectors) for w in words]).reshape(len(words), -1)
        return pa.array(network.probability(pools) if len(words) else [], pa.float64())

    return read.select("doc_id", score("words").alias("score"))
