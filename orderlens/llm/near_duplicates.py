"""Near-duplicate documents: MinHash bands for candidates, odd sketches to sift them, full sets to confirm.

A document's MinHash samples serve twice. In bands they bring similar
documents together, and folded into a bitmap of parities they estimate a
pair's similarity from the number of bits that differ. Estimates are tight for
similar sets, so few pairs reach the exact comparison of full shingle sets.

Documents with equal sets form one class from the start. Within a bucket,
members are first compared with one hub, and linked groups are joined. Then
every document is compared with each group that it shares a bucket with and
isn't part of, until one link is found. No link between groups is lost, while
a group of n copies takes about n comparisons, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import Memo, free_name, import_on_workers, row_key, saved, saved_compact
from .components import components

BANDS, ROWS = 40, 6
SKETCH_BITS = 512
MARGIN = 0.15  # below the threshold, in similarity, at which an estimate rules a pair out: over four and a half standard deviations, so that bands miss more
SEATS = 256  # documents of a group, and visitors, that one comparison step holds

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_MASKS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_ROW_FACTORS = _random.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_KEYS = _random.integers(1, 2**63, BANDS, dtype=np.uint64)
_SLOT_KEYS = _random.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)

word_hash = Memo(xxhash.xxh3_64_intdigest)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words; of all words, if there are fewer.

    Words are divided by ASCII white space, and A to Z are lower-cased.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(word_hash.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1 if size else 0
    runs = np.zeros(count, np.uint64)
    for i in range(size):
        runs = mixed(runs) + hashes[i : i + count]
    return np.unique(mixed(runs))


def samples(found: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set that isn't empty."""
    values = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 2048):
        part = values[None, i : i + 2048] ^ _MASKS[:, None]
        part *= _FACTORS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.astype(np.uint64).reshape(BANDS, ROWS) * _ROW_FACTORS
    return mixed(mixed(rows).sum(axis=1, dtype=np.uint64) ^ _BAND_KEYS).view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """A bitmap whose bits say whether an odd number of samples fell on them."""
    slots = (mixed(least.astype(np.uint64) * _MIX ^ _SLOT_KEYS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def most_bits(similarity: float) -> int:
    """How many bits differ between the sketches of two sets of this similarity, on average."""
    different = 2 * BANDS * ROWS * (1 - similarity)
    return round(SKETCH_BITS / 2 * (1 - exp(-2 * different / SKETCH_BITS)))


def signature(text: Column, size: int) -> Column:
    """Size of the set, a digest equal for equal sets, band keys and sketch; the last three null or empty for empty sets."""

    @F.arrow_udf("n_shingles long, same binary, bands array<long>, sketch array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts, same, bands, sketches = [], [], [], []
            for t in batch:
                found = shingles(t.as_py(), size)
                counts.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                least = samples(found) if len(found) else None
                bands.append([] if least is None else band_keys(least))
                sketches.append([] if least is None else odd_sketch(least))
            columns = [pa.array(counts, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "same", "bands", "sketch"])

    return sign(text)


def full_set(text: Column, size: int) -> Column:
    @F.arrow_udf("binary")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingles(t.as_py(), size).tobytes() for t in batch], pa.binary())

    return found(text)


def differing_bits(a: str, b: str) -> Column:
    bits = F.lit(0)
    for i in range(SKETCH_BITS // 64):
        bits = bits + F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i)))
    return bits


def confirmed(seated: DataFrame, visitors: DataFrame, sets: DataFrame, percent: int, every: bool) -> DataFrame:
    """Links (a, b) between a group's visitors and its seated documents, by their full sets.

    Both frames have ``group`` and ``id``. Returns all links if ``every``, else
    for each visitor and step the first. Large groups are split into steps on
    both sides, so a worker holds at most ``SEATS`` visitors' sets.
    """
    blocks = lambda frame, name: frame.groupBy("group").agg(F.ceil(F.count("*") / SEATS).cast("int").alias(name))
    sizes = blocks(seated, "rows").join(blocks(visitors, "columns"), "group")
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    seats = seated.join(sizes, "group").select("group", "id", deal("rows").alias("row"), each("columns").alias("column"), F.lit(0).alias("visits"))
    visits = visitors.join(sizes, "group").select("group", "id", each("rows").alias("row"), deal("columns").alias("column"), F.lit(1).alias("visits"))
    most = most_bits(percent / 100 - MARGIN)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, held, ids, sketches, waiting = None, [], [], None, None
        for batch in batches:
            links: list[tuple[int, int]] = []
            columns = [batch.column(c).to_pylist() for c in ("group", "row", "column", "visits", "id", "sketch", "found")]
            for group, row, column, visiting, i, sketch, found in zip(*columns, strict=True):
                if (group, row, column) != step:
                    step, held, ids, sketches = (group, row, column), [], [], []
                    waiting = None
                own = np.frombuffer(found, np.uint64)
                if visiting:
                    held.append(own)
                    ids.append(i)
                    sketches.append(sketch)
                    continue
                if not held:
                    continue
                if waiting is None:
                    sketches, waiting = np.array(sketches, np.int64), np.ones(len(held), bool)
                near = np.bitwise_count((sketches ^ np.array(sketch, np.int64)).view(np.uint64)).sum(axis=1) <= most
                for k in np.flatnonzero(near & waiting).tolist():
                    other = held[k]
                    small, large = sorted((len(own), len(other)))
                    if 100 * small < percent * large or ids[k] == i:
                        continue
                    both = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * both >= percent * (small + large - both):
                        links.append((ids[k], i))
                        waiting[k] = every
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    rows = seats.union(visits).join(sets, "id").select("group", "row", "column", "visits", "id", "sketch", "found")
    order = ["group", "row", "column"]
    return rows.repartition(*order).sortWithinPartitions(*order, F.desc("visits")).mapInArrow(compare, "a long, b long")


def links(documents: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes (id, key, n_shingles, bands, sketch) that join the same groups as all links would."""
    most = most_bits(percent / 100 - MARGIN)
    alike = (differing_bits("sketch", "other_sketch") <= most) & (100 * F.least("n_shingles", "other_n") >= percent * F.greatest("n_shingles", "other_n"))
    features = classes.select("id", "n_shingles", "sketch")
    others = lambda name: features.select(F.col("id").alias(name), F.col("n_shingles").alias("other_n"), F.col("sketch").alias("other_sketch"))

    members = classes.select("id", F.explode("bands").alias("band"))
    # The hub is the id nearest to the band's key in its bits, so each bucket draws its own.
    shared = members.groupBy("band").agg(F.count("*").alias("n"), F.min(F.col("id").bitwiseXOR(F.col("band"))).alias("hub")).filter("n > 1")
    members = saved_compact(members.join(shared.select("band", F.col("hub").bitwiseXOR(F.col("band")).alias("hub")), "band"))

    wanted = members.select("id").distinct().join(classes.select("id", "key"), "id")
    texts = documents.select(row_key("doc_id", "text").alias("key"), "text").join(wanted, "key").dropDuplicates(["id"])
    sets = saved(texts.select("id", full_set(F.col("text"), size).alias("found")).join(features.select("id", "sketch"), "id"))

    pairs = members.filter("id <> hub").select("id", "hub").distinct().join(features, "id").join(others("hub"), "hub").filter(alike)
    nearest = F.slice(F.array_sort(F.collect_list(F.struct(differing_bits("sketch", "other_sketch").alias("bits"), "hub"))), 1, 2)
    chosen = saved_compact(pairs.groupBy("id").agg(nearest.alias("near")).select("id", F.explode("near.hub").alias("group")))
    hubs = chosen.select("group").distinct().select("group", F.col("group").alias("id"))
    first = saved_compact(confirmed(chosen, hubs, sets, percent, every=True))

    grouped = components(first)
    group = F.coalesce("component", "id").alias("group")
    members = members.select("band", "id").join(grouped.withColumnRenamed("node", "id"), "id", "left").select("band", "id", group)
    by_group = members.groupBy("band", "group").agg(F.count("*").alias("n"), F.min("id").alias("other"))
    several = by_group.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("group", "n").alias("largest")).filter("groups > 1").select("band", "largest")
    # Of two single documents in a bucket, the sketches tell; a larger group is met as a whole.
    met = by_group.join(several, "band").join(others("other"), "other").withColumnsRenamed({"group": "other_group"})
    smaller = members.join(several.withColumnRenamed("largest", "most"), "band").filter("group <> most").join(features, "id").drop("most")
    apart = (F.col("other_group") == F.col("largest")) | (F.col("group") < F.col("other_group"))
    open_pairs = smaller.join(met, "band").filter((F.col("group") != F.col("other_group")) & apart & ((F.col("n") > 1) | alike))
    visitors = saved_compact(open_pairs.select(F.col("other_group").alias("group"), "id").distinct())
    seated = sets.select("id").join(grouped.withColumnRenamed("node", "id"), "id", "left").select("id", group).join(visitors.select("group").distinct(), "group", "left_semi")
    known = grouped.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return known.union(confirmed(seated.select("group", "id"), visitors, sets, percent, every=False))


def marked(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text): key, doc_id, n_shingles, component_id, kept.

    Two documents are linked if their shingle sets' intersection is at least
    ``percent`` of their union. ``component_id`` is the smallest doc_id that
    links lead to, and ``kept`` says whether it is the row's own. Texts
    without words are linked with nothing. A row without doc_id can be linked
    and is kept only where no linked row has one. ``key`` is the row's content
    key (``row_key``).
    """
    import_on_workers(documents.sparkSession)
    signed = documents.select(row_key("doc_id", "text").alias("key"), "doc_id", signature(F.col("text"), shingle_words).alias("s"))
    signed = saved(signed.select("key", "doc_id", "s.*"))
    classes = signed.filter("same is not null").groupBy("same").agg(F.min("doc_id").alias("least"), F.min("key").alias("key"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch")))
    classes = saved(classes.withColumn("id", F.monotonically_increasing_id()))

    grouped = components(links(documents, classes, shingle_words, percent))
    labelled = classes.select("id", "same", "least").join(grouped.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    # Compared as text, the key has a shuffle of its own on both sides, in which Spark can split a component of very many classes.
    of_class = labelled.withColumn("component", F.col("component").cast("string")).join(smallest.withColumn("component", F.col("component").cast("string")), "component")
    of_class = of_class.select("same", "component_id")
    result = signed.select("key", "doc_id", "n_shingles", "same").join(of_class, "same", "left")
    component = F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("key", "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def deduplicated(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged; repeated rows are kept once."""
    kept = marked(documents, shingle_words, percent).filter("kept").select("key").distinct()
    name = free_name(documents, "content_key")
    once = documents.withColumn(name, row_key("doc_id", "text")).join(kept.withColumnRenamed("key", name), name, "left_semi")
    return once.dropDuplicates([name]).select(*documents.columns)
