"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in Spark expression over the whole text, and the
table says which values a document of prose has. Null texts count as empty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import free_name, let, text_of, words_of

WINDOW = 8

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the and of to in is that it for was on are with as by this be at from or "
    "de la le les des et est en du une dans qui pas au que avec pour sur "
    "der die das und ist von zu den mit für auf ein eine im nicht dem des sich "
    "el y los del las por un con no su para al se es lo mi"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


# What every document has to meet, whatever else is asked.
BASE_RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_percent", None, 30),
)

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", 2, 14),
    Rule("symbols_per_word", None, 0.1),
    Rule("shouts_per_word", None, 0.5),
    Rule("letterless_word_share", None, 0.25),
    Rule("stop_word_share", 0.03, None),
    Rule("duplicate_line_share", None, 0.4),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight that occurs twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.when(k == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), at - F.get(starts, k - 1))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def of_windows(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))

        def twice(pairs: Column) -> Column:
            same = lambda x, k: x["h"].eqNullSafe(F.get(pairs, k)["h"])
            return F.array_sort(F.transform(F.filter(pairs, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["k"]))

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(repeats, let(let(pairs, twice), covered)).otherwise(F.lit(0).cast("long"))

    def of_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return let(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(WINDOW)))), of_windows)

    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def counts(text: Column) -> Column:
    """The counts that the measures are made of, as one struct."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    bare = lambda w: F.rtrim(F.lower(w), F.lit(".,;:!?"))
    letterless = r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])"
    number = lambda c: c.cast("long")
    return let(
        words_of(text),
        lambda words: F.struct(
            number(F.size(words)).alias("n_words"),
            number(F.length(F.array_join(words, ""))).alias("word_chars"),
            number(F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
            let(lines, lambda x: number(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            number(F.size(lines)).alias("n_lines"),
            number(F.length(F.regexp_replace(text, r"[^!]+", ""))).alias("n_shouts"),
            number(F.regexp_count(text, F.lit(letterless))).alias("n_letterless"),
            number(F.size(F.filter(words, lambda w: bare(w).isin(STOP_WORDS)))).alias("n_stop_words"),
        ),
    )


def measure(name: str, c: Column) -> Column:
    """A measure over the struct of counts; shares of nothing are 0."""
    share = lambda part, whole: F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))
    return {
        "n_words": lambda: c["n_words"],
        "repeat_percent": lambda: F.coalesce(F.try_divide(100 * c["n_repeat_words"], c["n_words"]), F.lit(0.0)),
        "mean_word_length": lambda: share("word_chars", "n_words"),
        "symbols_per_word": lambda: share("n_symbols", "n_words"),
        "shouts_per_word": lambda: share("n_shouts", "n_words"),
        "letterless_word_share": lambda: share("n_letterless", "n_words"),
        "stop_word_share": lambda: share("n_stop_words", "n_words"),
        "duplicate_line_share": lambda: share("n_dup_lines", "n_lines"),
    }[name]()


def passes(c: Column, rules: tuple[Rule, ...]) -> Column:
    """Whether the counts meet every rule."""
    met = F.lit(True)
    for rule in rules:
        value = measure(rule.measure, c)
        if rule.low is not None:
            met = met & (value >= rule.low)
        if rule.high is not None:
            met = met & (value <= rule.high)
    return met


def judged(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", into: str = "quality") -> DataFrame:
    """``documents`` with a struct column ``into``: the counts, ``base_failed`` and ``kept``.

    An existing column of that name is replaced. Empty texts fail the base rules.
    """
    counted = documents.withColumn(into, counts(text_of(text)))
    failed = ~passes(F.col(into), BASE_RULES)
    return counted.withColumn(into, F.struct(f"{into}.*", failed.alias("base_failed"), (~failed & passes(F.col(into), rules)).alias("kept")))


def keep_good(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that meet every rule, with their columns unchanged."""
    name = free_name(documents, "quality_of_text")
    return judged(documents, rules, into=name).filter(F.col(name)["kept"]).drop(name)
