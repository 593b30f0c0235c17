"""The corpus pipeline from documents to sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from orderlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int) -> str:
    rng = random.Random(seed)
    words = "the and of to in is that it was river town garden stone light morning people old street water friend letter house winter summer".split()
    return " ".join(rng.choice(words) + rng.choice(["", "", "", ",", "."]) for _ in range(120))


def encoded(text: str | None) -> list[int]:
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 2]


def put_together(rows) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.length == len(ids)
        found[r.doc_id] += ids
    return found


def test_packed_sequences_hold_every_id_once(spark):
    texts = [None, "", "one", prose(1) * 60, *map(prose, range(300))]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER, group_tokens=20_000).collect()
    assert put_together(rows) == {i: encoded(t) for i, t in enumerate(texts)}
    lengths: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0) and r.doc_tokens == len(encoded(texts[r.doc_id]))
        lengths[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths.values())


def test_stages_take_effect_and_keep_the_columns(spark, tmp_path):
    copy = prose(1).rsplit(" ", 1)[0] + " end"
    texts = [prose(1), copy, prose(2) + " write to ann@mail.example soon", "# $ % short", None, "", prose(3)]
    rows = [(i, t, "en", "web", len(t or ""), "own") for i, t in enumerate(texts)] + [(6, texts[6], "en", "web", len(texts[6]), "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, Key string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    masked = {r.doc_id: r for r in kept.collect()}
    assert set(masked) == {0, 2, 6} and kept.count() == 3 and all(r.Key == "own" for r in masked.values())
    assert masked[2].text == texts[2].replace("ann@mail.example", "[EMAIL]") and masked[2].n_chars == len(masked[2].text)
    assert put_together(corpus_pipeline.run(spark, str(tmp_path)).collect()) == {i: encoded(r.text) for i, r in masked.items()}


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
