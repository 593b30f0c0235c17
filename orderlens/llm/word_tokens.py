"""Token ids of whole texts under a lower-casing word-level BPE, for many texts at a time.

The tokenizer never joins characters across white space, so each distinct
word is encoded once and looked up after that. The words not seen before are
merged together, one merge in every word per step, on NumPy arrays. A word with
one punctuation mark at its end has the ids of both. Ids equal those of the
``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from .bpe import byte_symbols

NONE = np.int32(2**31 - 1)
GROUP = 8_000_000  # characters of texts whose words are looked up together
LONGEST = 48  # symbols of a piece that is merged on arrays; the library encodes longer ones
END = b"\xff" * 4  # ends a word's ids; no id below 2**24 holds this
# Words that the library encodes: special tokens, and letters beyond Latin, whose normal forms depend on the Unicode version.
ODD = regex.compile("^[^\\n]*?(?:<[|]|İ|[^\\x00-ɏ])[^\\n]*", regex.MULTILINE)


class WordTokens:
    def __init__(self, path: str, size: int = 600_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        vocab = spec["model"]["vocab"]
        ending = spec["model"]["end_of_word_suffix"]
        symbols = {b: c for c, b in byte_symbols().items()}
        self.inner = np.array([vocab[symbols[b]] for b in range(256)], np.int64)
        self.final = np.array([vocab[symbols[b] + ending] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # What may be merged first, for every pair of bytes inside a piece and at its end.
        left, right = np.repeat(self.inner, 256), np.tile(np.arange(256), 256)
        self.starts = self.ranks(left, self.inner[right]).reshape(256, 256)
        self.start_ends = self.ranks(left, self.final[right]).reshape(256, 256)
        self.marks = {mark: self.encode_alone(mark) for mark in ".,;:!?"}
        self.seen: dict[str, bytes] = {"": b""}
        self.again: dict[str, bytes] = {}
        self.size = size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, NONE where there is none (a symbol below 0 is no symbol)."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.order[at], NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces of about the same length."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n, width = len(pieces), int(lengths.max())
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        # One column more on either side stands for "no symbol"; links go past merged symbols.
        symbol = np.full((n, width + 2), -1, np.int64)
        symbol[:, 1:-1] = np.where(np.arange(width) < lengths[:, None], self.inner[data], -1)
        symbol[np.arange(n), lengths] = self.final[data[np.arange(n), lengths - 1]]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        rank = np.full((n, width + 2), NONE, np.int32)
        rows = np.arange(n)
        rank[:, 1:-2] = np.where(np.arange(1, width) < lengths[:, None], self.starts[data[:, :-1], data[:, 1:]], NONE)
        longer = rows[lengths > 1]
        last = lengths[longer]
        rank[longer, last - 1] = self.start_ends[data[longer, last - 2], data[longer, last - 1]]
        while len(rows):
            at = rank[rows].argmin(axis=1)
            best = rank[rows, at]
            live = best != NONE
            rows, at, best = rows[live], at[live], best[live]
            if not len(rows):
                break
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            symbol[rows, at] = self.merged[best]
            symbol[rows, gone] = -1
            rank[rows, gone] = NONE
            after[rows, at] = following
            before[rows, following] = at
            new = symbol[rows, at]
            rank[rows, at] = self.ranks(new, symbol[rows, following])
            rank[rows, previous] = self.ranks(symbol[rows, previous], new)
        kept = symbol >= 0
        flat = symbol[kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def learn(self, words: set[str]) -> None:
        """Encode words not seen before."""
        lines = "\n".join(words)
        if not is_latin(lines) and (odd := set(ODD.findall(lines))):
            self.seen.update((word, self.encode_alone(word)) for word in odd)
            words = words - odd
        # Words of letters alone are one piece each.
        marked = {word: word[:-1] for word in words if word[-1] in self.marks and word[:-1].isalpha()}
        letters = {word for word in words if word.isalpha()}
        rest = words - letters - marked.keys()
        letters.update(core for core in marked.values() if core not in self.seen)
        pieces = {word: word.lower() for word in letters}
        ids = self.of_pieces(set(pieces.values()))
        self.seen.update((word, ids[piece]) for word, piece in pieces.items())
        self.seen.update((word, self.seen[core] + self.marks[word[-1]]) for word, core in marked.items())
        if rest:
            found = self.pieces.findall(unicodedata.normalize("NFC", "\n".join(rest)).lower())
            ids = self.of_pieces(set(found) - {"\n"}) | {"\n": END}
            self.seen.update(zip(rest, b"".join(map(ids.__getitem__, found)).split(END), strict=False))

    def of_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of lower-case pieces."""
        known = {}
        by_length: dict[int, list[bytes]] = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            if len(data) > LONGEST:
                known[piece] = self.encode_alone(piece)
            else:
                by_length[(len(data) + 1) // 2].append(data)
        for group in by_length.values():
            for i in range(0, len(group), 4096):
                part = group[i : i + 4096]
                known.update(zip(map(bytes.decode, part), self.merge(part), strict=True))
        return known

    def encode_alone(self, word: str) -> bytes:
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out = []
        start = 0
        while start < len(texts):
            # Many new words are merged faster together; the characters bound the memory for a group.
            end, characters = start, 0
            while end < len(texts) and characters < GROUP:
                characters += len(texts[end])
                end += 1
            # Lower-casing first makes fewer different words.
            part = [(t.lower() if is_latin(t) else t).replace("\n", " ").split(" ") for t in texts[start:end]]
            start = end
            needed = set().union(*part)
            new = needed.difference(self.seen)
            if len(self.seen) + len(new) > self.size:
                # Words that came back since the last time are kept, and left out next time unless they come back again.
                self.seen = {"": b""} | {word: self.seen[word] for word in self.again if word in self.seen}
                self.again = {}
                new = needed.difference(self.seen)
            elif 2 * len(self.seen) > self.size:
                self.again.update(dict.fromkeys(needed - new))
            if new:
                self.learn(new)
            out += [b"".join(map(self.seen.__getitem__, words)) for words in part]
        return out


def is_latin(text: str) -> bool:
    """Whether a text has no letters beyond Latin-1 and nothing that looks like a special token."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<|" not in text


@lru_cache(maxsize=4)
def load(path: str) -> WordTokens:
    return WordTokens(path)
