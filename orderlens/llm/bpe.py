"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one BPE encoding, and that encoding has one last
token. A token may follow another only if merging their joined bytes gives the
two back, and a sequence is the encoding of its bytes exactly when all its
neighbours may stand together. So one pass over a word's vocabulary
matches, which a suffix automaton lists, stores each prefix's last token, and
the back-pointers spell the ids.

Ids equal those of the ``tokenizers`` library for the same file, special
tokens in the text included.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import Memo
from .suffix_automaton import SuffixAutomaton

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 40


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file; words seen before are looked up."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = byte_symbols()
        vocab = spec["model"]["vocab"]
        self.pieces = {i: bytes(byte[c] for c in token) for token, i in vocab.items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: token.encode() for token, i in special.items()}
        self.special = {token: np.uint32(i).tobytes() for token, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocab[a], vocab[b]
            self.rank[pair] = rank
            parts.setdefault(vocab[a + b], pair)
        self.parts = parts
        self.matcher = SuffixAutomaton({self.pieces[i]: i for i in vocab.values()})
        self.left_edges = Memo(lambda token: self.edges(token, 0))
        self.right_edges = Memo(lambda token: self.edges(token, 1))
        self.together = Memo(self.may_follow, 2_000_000)
        self.words = Memo(self.encode_word)

    def edges(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces at one edge of a token while it is merged, each with the rank of the merge that ends it."""
        found, until = [(token, NEVER)], NEVER
        while token in self.parts:
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]
            found.append((token, until))
        return found

    def may_follow(self, pair: int) -> bool:
        """Whether no merge across the border comes before those inside the two tokens; of equal ranks the left is first."""
        for a, a_ends in self.right_edges[pair >> 32]:
            for b, b_ends in self.left_edges[pair & 0xFFFFFFFF]:
                across = self.rank.get((a, b), NEVER)
                if across < a_ends and across <= b_ends and across != NEVER:
                    return False
        return True

    def encode_word(self, word: str) -> bytes:
        data = word.encode("utf-8", "surrogatepass")
        tokens = [-1] * (len(data) + 1)  # the last token of each prefix
        starts = [0] * (len(data) + 1)  # and where it starts
        together = self.together
        for end, length, token in self.matcher.matches(data):
            if tokens[end] < 0:
                start = end - length
                if not start or ((before := tokens[start]) >= 0 and together[before << 32 | token]):
                    tokens[end] = token
                    starts[end] = start
        ids, at = array("I"), len(data)
        while at:
            ids.append(tokens[at])
            at = starts[at]
        ids.reverse()
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        get = self.words.__getitem__
        if self.special_pattern is None or not self.special_pattern.search(text):
            return b"".join(map(get, WORDS.findall(text)))
        return b"".join(self.special.get(part) or b"".join(map(get, WORDS.findall(part))) for part in self.special_pattern.split(text))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(text: Column, path: str) -> Column:
    """The ids of each text as binary (little-endian unsigned 32-bit); null and empty texts have none."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            yield pa.array([bpe.encode(t.as_py() or "") for t in batch], pa.binary())

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text that the ids spell, special tokens kept."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            yield pa.array([bpe.decode(i.as_py() or b"") for i in batch], pa.string())

    return text(ids)


def round_trip_digests(text: Column, path: str) -> Column:
    """Per text: number of ids, SHA-256 of the ids, SHA-256 of the text decoded from them.

    Encodes and decodes in one step, so that neither ids nor decoded texts
    leave the Python worker.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for batch in batches:
            rows = []
            for t in batch:
                ids = bpe.encode(t.as_py() or "")
                decoded = bpe.decode(ids).encode("utf-8", "surrogatepass")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, a, b = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
