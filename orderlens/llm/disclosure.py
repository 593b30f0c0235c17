"""Removing personal data: identifiers by pattern, and the terms that reveal them by corpus statistics.

An identifier is masked wherever it stands. A term near it may still give it
away: if a word occurs almost only beside one person's address, the word names
that person. How much a term says about an identifier is measured over the
corpus as the share of the identifier's information content that knowing the
term supplies (pointwise mutual information over information content). Terms
above one threshold are generalised, and above a higher one removed, wherever
they stand in a document that holds the identifier.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import spans
from .common import free_name, row_key, saved, text_of

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and a start that is no middle of a run keep long runs of characters linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# White space with the punctuation on either side; a run of punctuation is tried once, so long ones stay linear.
BETWEEN_WORDS = r"""(?:(?<![.,;:!?"'()])[.,;:!?"'()]++)?[\x20\x09-\x0D]++[.,;:!?"'()]*+"""

REACH = 60  # code points on either side of an identifier in which terms count as beside it
FEW = 250_000  # rows that every executor can hold
# Names can have hyphens, apostrophes and accents, and user names digits, dots and underscores; one letter alone says nothing.
TERM = r"^(?=.*[\p{L}\p{N}])@?[\p{L}\p{M}\p{N}'’_.-]{2,}$"
MIN_CONTEXTS = 3
GENERALISE_AT = 0.8
REMOVE_AT = 0.95


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def identifiers(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers, in this order of kinds, then by start."""
    return F.concat(
        spans.find(text, "email", EMAIL),
        spans.find(text, "ip", IP, lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        spans.find(text, "card", CARD, lambda v: F.length(digits(v)).between(16, 19) & F.call_function("luhn_check", digits(v))),
        spans.find(text, "phone", PHONE, lambda v: F.length(digits(v)).between(8, 15)),
    )


def bare_words(text: Column) -> Column:
    """The distinct words, lower-cased, without punctuation at their ends; an empty one may be among them."""
    return F.array_distinct(F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), BETWEEN_WORDS))


def terms(text: Column) -> Column:
    """The bare words that can be terms."""
    return F.filter(bare_words(text), lambda w: w.rlike(TERM))


def beside_identifiers(documents: DataFrame) -> DataFrame:
    """One row for each identifier of a document: row, key, entity, and the terms beside it."""
    # An outer explode keeps Spark from searching the texts once more to leave out empty arrays.
    each = documents.select(F.monotonically_increasing_id().alias("row"), row_key("doc_id", "text").alias("key"), "text", F.explode_outer(identifiers(text_of())).alias("s")).filter("s is not null")
    s = F.col("s")
    # One code point more than the context shows whether its border cuts a word; such a word is left out.
    before = F.substring(F.col("text"), F.greatest(s["start"] - REACH - 1, F.lit(0)) + 1, F.least(s["start"], F.lit(REACH + 1)))
    before = F.when(s["start"] > REACH, F.regexp_replace(before, r"^\S*+", "")).otherwise(before)
    after = F.substring(F.col("text"), s["end"] + 1, F.lit(REACH + 1))
    after = F.when(F.length(after) > REACH, F.regexp_replace(after, r"(?<!\S)\S*+$", "")).otherwise(after)
    entity = F.concat_ws(":", s["kind"], F.lower(s["value"]))
    return each.select("row", "key", entity.alias("entity"), terms(F.concat_ws(" ", before, after)).alias("terms"))


def revealing_terms(documents: DataFrame, beside: DataFrame, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """Pairs of entity and term with ``disclosed``, the share of the entity's information that the term supplies.

    Counts are numbers of rows, over all of ``documents``. A pair needs
    ``min_contexts`` different contexts, so copies of one text prove nothing.
    """
    each = beside.select("row", "entity", F.hash("terms").alias("context"), F.explode("terms").alias("term"))
    pairs = each.groupBy("entity", "term").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row").alias("both")).filter(F.col("contexts") >= min_contexts)
    entities = beside.groupBy("entity").agg(F.count_distinct("row").alias("with_entity"))
    # Only terms of ``pairs`` are looked up here, so other words needn't be told from terms.
    with_term = documents.select(F.explode_outer(bare_words(text_of())).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    total = documents.agg(F.count("*").alias("total"))
    joined = pairs.join(entities, "entity").join(with_term, "term").crossJoin(F.broadcast(total))  # one row
    information = F.greatest(F.log2(F.col("total") / F.col("with_entity")), F.lit(1e-9))
    disclosed = 1 + F.log2(F.least(F.col("both") / F.col("with_term"), F.lit(1.0))) / information
    return joined.select("entity", "term", disclosed.alias("disclosed"))


def own_terms(documents: DataFrame, beside: DataFrame, revealing: DataFrame) -> DataFrame:
    """Key, term and ``disclosed`` for the words of each document, near or far, that reveal one of its identifiers."""
    revealing = saved(revealing)
    # Few terms go to the words; only many are worth a shuffle of all words.
    revealing = F.broadcast(revealing) if revealing.count() <= FEW else revealing
    words = documents.select(row_key("doc_id", "text").alias("key"), F.explode(bare_words(text_of())).alias("term"))
    return words.join(revealing, "term").join(beside.select("key", "entity"), ["key", "entity"], "left_semi").groupBy("key", "term").agg(F.max("disclosed").alias("disclosed"))


def scanned(documents: DataFrame, generalise_at: float = GENERALISE_AT, remove_at: float = REMOVE_AT, min_contexts: int = MIN_CONTEXTS, into: str = "personal") -> DataFrame:
    """``documents`` with column ``into``: the spans to mask in ``text``.

    Identifiers come first, by kind and start, then the terms that reveal one
    of the document's identifiers, as kinds ``generalise`` and ``remove``.
    Null and empty texts have no spans. Repeated rows each keep their own.
    """
    key = row_key("doc_id", "text")
    beside = saved(beside_identifiers(documents))
    revealing = revealing_terms(documents, beside, min_contexts).filter(F.col("disclosed") >= generalise_at)
    own = own_terms(documents, beside, revealing)
    # Longer terms come before their beginnings, so that they are found whole.
    listed = lambda keep: F.array_join(F.sort_array(F.collect_list(F.when(keep, F.concat(F.lit(r"\Q"), "term", F.lit(r"\E")))), asc=False), "|")
    removed = F.col("disclosed") >= remove_at
    own = own.groupBy("key").agg(listed(~removed).alias("generalise"), listed(removed).alias("remove"))
    names = {name: free_name(documents, name) for name in ("key", "generalise", "remove")}
    own = own.select(*(F.col(a).alias(b) for a, b in names.items()))
    text = text_of()
    word = lambda c: F.when(F.coalesce(F.col(c), F.lit("")) == "", spans.NOTHING).otherwise(F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}@._%+-])(?:"), F.col(c), F.lit(r")(?![\p{L}\p{M}\p{N}@])")))
    all_spans = F.concat(identifiers(text), *(F.when(F.col(names[c]).isNull(), F.array().cast(spans.SPAN)).otherwise(spans.find(text, c, word(names[c]))) for c in ("generalise", "remove")))
    joined = documents.withColumn(names["key"], key).join(own, names["key"], "left")
    return joined.withColumn(into, all_spans).drop(*names.values())


def sanitised(documents: DataFrame, **thresholds: float) -> DataFrame:
    """``documents`` with ``text`` masked and all columns kept: ``[EMAIL]`` and the like, ``[TERM]``, or nothing.

    A null text stays null. ``n_chars`` is counted anew where it is a column.
    """
    name = free_name(documents, "spans_to_mask")
    mask = lambda s: F.when(s["kind"] == "remove", "").when(s["kind"] == "generalise", "[TERM]").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
    found = scanned(documents, into=name, **thresholds)
    text = F.when(F.size(name) > 0, spans.replaced(F.col("text"), spans.by_start(F.col(name), (*KINDS, "generalise", "remove")), mask)).otherwise(F.col("text"))
    masked = found.withColumn("text", text)
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.drop(name)
