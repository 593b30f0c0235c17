"""The Spark operators on small tables with nulls, repeated rows, empty and long texts, and clashing column names.

All texts, identifiers and secrets are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from orderlens.llm import disclosure, metric_tree, near_duplicates, quality, secret_scan, url_rules
from orderlens.llm.components import components
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, key string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(None, None, None), (0, texts[0], "kept")], SCHEMA)


def words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(8):
        base = words(rng, 60)
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(60)] = "edit" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += ["", "one", "one", "One  "]
    sets = [frozenset(zip(w, w[1:])) or frozenset([tuple(w)] if w else []) for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.marked(table(spark, texts), shingle_words=2).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == sorted([*enumerate(group), (0, 0)])
    assert len(found) == len(texts) + 2
    kept = near_duplicates.deduplicated(table(spark, texts), shingle_words=2)
    assert kept.columns == ["doc_id", "text", "key"] and {r.doc_id for r in kept.collect()} - {None} == set(group)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_terms_that_reveal_an_address_are_masked(spark):
    rng = random.Random(1)
    told = [f"{' '.join(words(rng, 12))} zanzibar ann@mail.example {' '.join(words(rng, 12))}" for _ in range(6)]
    plain = [" ".join(words(rng, 30)) for _ in range(60)]
    docs = table(spark, [*told, *plain, "", "call +1 (555) 010-0199 or 10.0.0.256 or 10.0.0.7"])
    found = disclosure.sanitised(docs)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert found.columns == docs.columns and found.count() == docs.count()
    assert all("zanzibar" not in texts[i] and "[EMAIL]" in texts[i] for i in range(6))
    assert [texts[i] for i in range(6, 66)] == plain and texts[None] is None
    assert texts[67] == "call [PHONE] or 10.0.0.256 or [IP]"


def test_words_at_the_ends_of_text_and_context_stand_beside_an_identifier(spark):
    gap = " " + "-" * (disclosure.REACH - 8) + " "
    texts = ["Quill ann@mail.example wrote", "to ann@mail.example Quill", f"x border{gap}ann@mail.example{gap}border x", f"x cutborder{gap}ann@mail.example{gap}bordercut x"]
    found = {r.key: r.terms for r in disclosure.beside_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    keys = [r.key for r in spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(disclosure.row_key("doc_id", "text").alias("key")).collect()]
    own = [set(found[k]) for k in keys]
    assert "quill" in own[0] and "wrote" in own[0] and "quill" in own[1]
    assert "border" in own[2] and not own[3] & {"border", "cutborder", "bordercut"}


def test_names_far_from_the_address_are_masked(spark):
    rng = random.Random(6)
    names = ["Smith-Jones", "O'Brien", "Li", "quill_99", "Zoe\u0308"]
    told = [f"{' '.join(words(rng, 12))} {' '.join(names)} ann@mail.example {' '.join(words(rng, 12))}" for _ in range(6)]
    letters = [f"{name}, {' '.join(words(rng, 40))} ann@mail.example" for name in names]
    plain = [" ".join(words(rng, 30)) for _ in range(60)]
    texts = [r.text for r in disclosure.sanitised(spark.createDataFrame(list(enumerate([*told, *letters, *plain])), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert not [(name, t) for t in texts for name in names if name in t]
    assert [t[t.index(",") :] for t in texts[6:11]] == [t[t.index(",") :].replace("ann@mail.example", "[EMAIL]") for t in letters]
    assert texts[11:] == plain


def test_random_strings_are_told_from_words(spark):
    """Trained on half of the labelled strings, tested on the other half."""
    rng = random.Random(2)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    parts = "load table user name count order total first value index query state region".split()
    rows = [("".join(rng.choice(letters) for _ in range(30)), True) for _ in range(300)]
    rows += [("_".join(rng.choice(parts) for _ in range(5)) + str(rng.randrange(9)), False) for _ in range(300)]
    rng.shuffle(rows)
    samples = spark.createDataFrame(rows[:300], "value string, random boolean")
    held_out = spark.createDataFrame(rows[300:], "value string, random boolean").crossJoin(secret_scan.train(samples))
    right = held_out.select(((secret_scan.bits_per_character(F.col("value"), F.col("bits")) > 0) == F.col("random")).alias("right"))
    assert right.filter("right").count() >= 285
    secret = next(v for v, is_random in rows if is_random and re.search("[0-9]", v))
    docs = table(spark, [f"see {secret} here", 'token = "abcdef"', "password: abc", "", "plain"])
    found = {r.doc_id: [(s.kind, s.value) for s in r.secrets] for r in secret_scan.scanned(docs, samples).collect()}
    assert found == {0: [("random", secret)], 1: [("assign", 'token = "abcdef')], 2: [], 3: [], 4: [], None: []}


def test_short_keys_and_keys_of_letters_are_found(spark):
    """The keys are made up."""
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choice(letters + "0123456789") for _ in range(n)) for n in range(12, 20)] + ["".join(rng.choice(letters) for _ in range(n)) for n in (16, 24, 40)]
    syllables = "re pre con ta tion ment ble ing er ver sta ter na li ra".split()
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randrange(2, 7)))
    plain = [" ".join([*(word() for _ in range(60)), "2024-01-31", "4000-1234-5678"]) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate([*(f"{word()} {k} {word()}" for k in keys), *plain])), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.secrets] for r in secret_scan.scanned(docs).collect()}
    assert [found[i] for i in range(len(keys))] == [[k] for k in keys]
    assert sum(len(found[i]) for i in range(len(keys), len(found))) <= 2


def test_quality_counts(spark):
    line = "the cat and the dog sat on a mat of straw"
    docs = table(spark, [f"{line}\n{line}\n", "", "# $ %", " ".join(words(random.Random(3), 30)), "x" * 100_000])
    found = {r.doc_id: r.quality for r in quality.judged(docs).collect()}
    assert (found[0].n_words, found[0].n_dup_lines, found[0].n_repeat_words, found[0].base_failed) == (22, 1, 22, True)
    assert (found[2].n_symbols, found[1].n_words, found[None].n_words, found[4].word_chars) == (3, 0, 0, 100_000)
    assert found[3].n_words == 30 and not found[3].base_failed and not found[3].kept  # no function words


def test_url_rules(spark):
    rules = [url_rules.HostRule("allow", "com"), url_rules.HostRule("block", "bad.com", "/x/")]
    urls = ["http://A.bad.com/x/1", "http://a.bad.com/y", "http://notbad.com/x/?q", "http://bad.com", "no url", "", None]
    pages = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    found = [(r.url_verdict.host, r.url_verdict.path, r.url_verdict.rule, r.url_verdict.verdict) for r in url_rules.judged(pages, rules).collect()]
    assert found[:3] == [("a.bad.com", "/x/1", "bad.com/x/", "block"), ("a.bad.com", "/y", "com/", "allow"), ("notbad.com", "/x/", "com/", "allow")]
    assert [f[:3] for f in found[3:]] == [("bad.com", "", None), ("", "", None), ("", "", None), ("", "", None)]


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_search_leaves_out_broken_vectors(spark, block_rows):
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [0.2, float("nan")]), (3, None), (4, [None, 1.0]), (5, [-1.0, 0.0]), (6, [2.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, e array<double>").select("id", metric_tree.whole_numbers(F.col("e")).alias("vector"))
    found = metric_tree.search(vectors, F.col("id") == 0, k=10, block_rows=block_rows).orderBy("rank").collect()
    assert [(r.rank, r.id, r.score) for r in found] == [(1, 6, 2048 * 1024), (2, 1, 1024**2 + 512**2), (3, 5, -(1024**2))]


def test_columns_survive_whatever_their_case(spark):
    rows = [(1, "write to ann@mail.example now", "a", "b", "c", "d", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Key string, Generalise string, Spans_To_Mask string, Content_Key string, Quality_Of_Text string")
    assert disclosure.sanitised(docs).collect()[0][2:] == rows[0][2:]
    assert near_duplicates.deduplicated(docs).collect()[0][2:] == rows[0][2:]
    assert quality.keep_good(docs, ()).columns == docs.columns


def test_repeated_rows_change_no_share(spark):
    rng = random.Random(1)
    told = [f"{' '.join(words(rng, 12))} zanzibar ann@mail.example {' '.join(words(rng, 12))}" for _ in range(6)]
    docs = spark.createDataFrame([*enumerate(told), *((i + 6, " ".join(words(rng, 30))) for i in range(60))], "doc_id long, text string")
    disclosed = lambda frame: {(r.entity, r.term): round(r.disclosed, 6) for r in disclosure.revealing_terms(frame, disclosure.beside_identifiers(frame)).collect()}
    assert disclosed(docs) == disclosed(docs.union(docs))
