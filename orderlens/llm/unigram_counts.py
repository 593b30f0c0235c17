"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer splits text into the pieces with the highest total score.
To count them, it is enough to carry the best score and its number of pieces
along the text. An Aho-Corasick automaton lists the pieces that end at each
character. Of equal scores the piece that starts first wins, and a character
that no piece covers counts as the bytes it is written in, both as in the
``tokenizers`` library's unigram model, whose double precision is used too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .common import Memo

SPACE = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts pieces with the vocabulary and scores of a ``sentencepiece`` model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.matcher = ahocorasick.Automaton()
        scores, pieces = [], []
        for i in ordinary:
            piece, score = model.id_to_piece(i), model.get_score(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"{path} has pieces across words: {piece}")
            self.matcher.add_word(piece, (len(piece), score))
            scores.append(score)
            pieces.append(piece)
        self.matcher.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.single = {piece for piece in pieces if len(piece) == 1}
        # No piece joins a word to a space after it, so words with the spaces before them stand alone; so do line ends in no piece.
        apart = "" if any("\n" in piece for piece in pieces) else "\n"
        self.segments = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + f"|{apart}" * bool(apart))
        self.counts = Memo(self.count_segment)

    def count_segment(self, text: str) -> int:
        n = len(text)
        score, count = [-inf] * (n + 1), [0] * (n + 1)
        score[0] = 0.0
        if self.single.issuperset(text):
            # Matches come by end, the longest first, which so wins ties.
            for end, (length, own) in self.matcher.iter(text):
                start = end + 1 - length
                total = score[start] + own
                if total > score[end + 1]:
                    score[end + 1] = total
                    count[end + 1] = count[start] + 1
            return count[n]
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.matcher.iter(text):
            ending[end].append(piece)
        for end, pieces in enumerate(ending, 1):
            for length, own in pieces:
                if score[end - length] + own > score[end]:
                    score[end], count[end] = score[end - length] + own, count[end - length] + 1
            if text[end - 1] not in self.single and score[end - 1] + self.unknown > score[end]:
                score[end], count[end] = score[end - 1] + self.unknown, count[end - 1] + len(text[end - 1].encode("utf-8", "surrogatepass"))
        return count[n]

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.counts.__getitem__, self.segments.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=4)
def load(path: str) -> UnigramCounter:
    return UnigramCounter(path)


def token_count(text: Column, path: str) -> Column:
    """The number of tokens of each text; null and empty texts have none."""

    @F.arrow_udf("long")
    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load(path)
        for batch in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in batch], pa.int64())

    return counts(text)
