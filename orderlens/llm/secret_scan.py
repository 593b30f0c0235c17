"""Finding secrets: fixed patterns, and random-looking strings by character Markov models.

Two first-order models over characters are trained from labelled samples, one
of random strings and one of ordinary words. A string is taken for a secret
when its likelihood under the first exceeds that under the second by enough
bits in all, so a short string needs clearer signs than a long one. How many
are enough is set on samples that the models haven't seen. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import spans
from .common import free_name, let, saved, text_of

KINDS = ("assign", "access", "hex")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]++"
HEX = r"[0-9a-f]{24,}+"

# Characters that the models tell apart; the first stands for any other.
ALPHABET = "^abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIZE = len(ALPHABET)
# Strings worth scoring; shorter ones hold too little to tell keys from names.
INSIDE = "[A-Za-z0-9+/_=-]"
CANDIDATE = rf"(?<!{INSIDE}){INSIDE}{{8,}}+"
MIN_BITS = 10.0  # random strings are rarer than one in a thousand long words
PASSED = 0.9999  # share of unseen ordinary strings that should stay below the threshold
SHORT = 12  # of unseen random strings cut to this length, no more than MISSED may stay below it
MISSED = 0.01
SAMPLE = 20_000


def known_secrets(text: Column) -> Column:
    """Spans of the fixed patterns, by start: assigned values of 6 characters or more, access keys of 20, hex strings of 24."""
    found = F.concat(
        spans.find(text, "assign", ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6),
        spans.find(text, "access", ACCESS, lambda v: F.length(v) >= 20),
        spans.find(text, "hex", HEX),
    )
    return spans.by_start(found, KINDS)


def transitions(value: Column) -> Column:
    """Each pair of neighbouring characters as one number below ``SIZE ** 2``."""
    code = lambda k: F.greatest(F.instr(F.lit(ALPHABET), F.substring(value, k, 1)), F.lit(1)) - 1
    return F.when(F.length(value) < 2, F.array().cast("array<int>")).otherwise(F.transform(F.sequence(F.lit(2), F.length(value)), lambda k: (code(k - 1) * SIZE + code(k)).cast("int")))


def train(samples: DataFrame) -> DataFrame:
    """One row with ``bits``: for each pair of characters, the log-likelihood ratio of its transition.

    ``samples`` holds ``value`` and ``random`` (boolean). Pairs seldom
    seen count by how common their second character is. Null values are left out.
    """
    pairs = samples.filter("value is not null and random is not null").select("random", F.explode(transitions(F.col("value"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    grid = samples.sparkSession.range(SIZE * SIZE).select(F.col("id").cast("int").alias("pair")).join(counts, "pair", "left")
    before, after = F.floor(F.col("pair") / SIZE), F.col("pair") % SIZE

    def chance(c: str) -> Column:
        n = F.coalesce(F.col(c), F.lit(0))
        of = lambda *key: F.sum(n).over(Window.partitionBy(*key))
        overall = (of(after) + 1) / (of(F.lit(0)) + SIZE)
        return (n + SIZE * overall) / (of(before) + SIZE)

    ratio = F.log2(chance("r")) - F.log2(chance("o"))
    table = grid.select("pair", ratio.alias("bits")).agg(F.array_sort(F.collect_list(F.struct("pair", "bits"))).alias("t"))
    return table.select(F.transform("t", lambda x: x["bits"]).alias("bits"))


def total_bits(value: Column, bits: Column) -> Column:
    """The log-likelihood ratio of a string: above 0 it looks random."""
    return F.aggregate(transitions(value), F.lit(0.0), lambda done, pair: done + F.get(bits, pair))


def bits_per_character(value: Column, bits: Column) -> Column:
    """The mean log-likelihood ratio of a string's transitions."""
    return total_bits(value, bits) / F.greatest(F.length(value) - 1, F.lit(1))


def model_of(samples: DataFrame) -> DataFrame:
    """One row with ``bits``, trained on three quarters of the strings, and ``enough``, the threshold that the rest sets.

    Keys that stand unnoticed among the ordinary strings can't raise it beyond what finds short random ones.
    """
    samples = saved(samples)
    unseen = F.pmod(F.xxhash64("value"), F.lit(4)) == 0
    model = train(samples.filter(~unseen))
    scored = samples.filter(unseen & F.regexp_like("value", F.lit(CANDIDATE))).crossJoin(F.broadcast(model))
    ordinary = F.when(~F.col("random"), total_bits(F.col("value"), F.col("bits")))
    short = F.when(F.col("random") & (F.length("value") >= SHORT), total_bits(F.substring("value", 1, SHORT), F.col("bits")))
    enough = F.greatest(F.least(F.percentile(ordinary, F.lit(PASSED)), F.percentile(short, F.lit(MISSED))), F.lit(MIN_BITS))
    return model.crossJoin(F.broadcast(scored.agg(enough.alias("enough"))))


def labelled_samples(documents: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Random strings and ordinary words, at most ``size`` of the first and the words of ``size / 20`` documents.

    Random strings are secrets that the fixed patterns find in ``documents``
    and as many encoded digests; the ordinary are other long words, paths, and
    numbers with their separators that several texts hold. Rows are
    chosen by hash, so equal tables give equal samples.
    """
    text = text_of()
    known = documents.filter(F.regexp_like(text, F.lit(f"{ASSIGN}|{ACCESS}|{HEX}"))).select(F.explode(known_secrets(text)).alias("s"))
    value = F.when(F.col("s")["kind"] == "assign", F.regexp_extract(F.col("s")["value"], ASSIGN, 2)).otherwise(F.col("s")["value"])
    known = known.select(value.alias("value")).orderBy(F.xxhash64("value")).limit(size // 2)
    digests = documents.sparkSession.range(size // 2).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))).alias("value"))
    # Texts are chosen by their hash alone; only those chosen are fetched, each once.
    hashed = documents.select(text.alias("text")).withColumn("h", F.xxhash64("text"))
    last = hashed.select("h").distinct().orderBy("h").limit(size // 20).agg(F.max("h").alias("last"))
    chosen = hashed.join(F.broadcast(last), F.col("h") <= F.col("last")).groupBy("h").agg(F.first("text").alias("text"))
    words = chosen.select("h", F.explode(F.regexp_extract_all("text", F.lit(rf"(?<!{INSIDE})(?:[A-Za-z/_-]{{6,}}+|[0-9/_=-]{{6,}}+)(?!{INSIDE})"), F.lit(0))).alias("value"))
    # A word that other texts hold too is no key that the patterns missed.
    words = words.groupBy("value").agg(F.count_distinct("h").alias("texts"), F.count("*").cast("int").alias("n")).filter("texts > 1").select(F.explode(F.array_repeat("value", F.col("n"))).alias("value"))
    return known.union(digests).withColumn("random", F.lit(True)).union(words.withColumn("random", F.lit(False)))


def scanned(documents: DataFrame, samples: DataFrame | None = None, into: str = "secrets") -> DataFrame:
    """``documents`` with the secrets of ``text`` as an array of spans, by start, in column ``into``.

    Kind ``random`` holds the strings that the models take for secrets outside
    the fixed patterns' matches. Null and empty texts have no spans.
    """
    model = model_of(labelled_samples(documents) if samples is None else samples)
    model_name, pattern_name = free_name(documents, "random_model"), free_name(documents, "random_pattern")
    text, bits = text_of(), F.col(model_name)["bits"]
    strings = F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
    random = F.filter(strings, lambda v: total_bits(v, bits) >= F.col(model_name)["enough"])
    # Only the few random strings are located, not all that were scored.
    either = lambda found: F.array_join(F.transform(found, lambda v: F.concat(F.lit(r"\Q"), v, F.lit(r"\E"))), "|")
    pattern = let(random, lambda found: F.when(F.size(found) == 0, spans.NOTHING).otherwise(F.concat(F.lit(f"(?<!{INSIDE})(?:"), either(found), F.lit(f")(?!{INSIDE})"))))
    # The model is one row of a few thousand numbers, whatever the corpus.
    found = documents.crossJoin(F.broadcast(model.select(F.struct("bits", "enough").alias(model_name)))).withColumn(pattern_name, pattern)
    # Step by step, as Spark's analysis of nested functions is limited in depth.
    found = found.withColumn(into, F.concat(known_secrets(text), spans.find(text, "random", F.col(pattern_name))))
    found = found.withColumn(into, spans.by_start(F.col(into), (*KINDS, "random"))).withColumn(into, spans.apart(F.col(into), KINDS))
    return found.drop(model_name, pattern_name)


def masked(documents: DataFrame, found: str = "secrets") -> DataFrame:
    """``documents`` with the spans of column ``found`` replaced by ``[SECRET]`` in ``text``."""
    return documents.withColumn("text", spans.replaced(F.col("text"), F.col(found), lambda s: F.lit("[SECRET]")))
