"""Packing token ids into fixed-length training sequences by first-fit decreasing.

Documents are dealt at random into groups, and each group is packed on its
own, so packing needs no order over the corpus. Within a group, pieces are
placed longest first, each into the first sequence with room. A tournament
tree over the room left finds that sequence in logarithmic time. Gaps that
remain are filled by cutting pieces of the emptiest sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import word_tokens
from .common import import_on_workers

SEQUENCE = 4096
GROUP_TOKENS = 1 << 21
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A piece: index of its document in the group, first id, number of ids.
Piece = tuple[int, int, int]


class Rooms:
    """The room left in each sequence, with the larger of two children in every node above."""

    def __init__(self, count: int, room: int):
        self.leaves = 1 << max(count - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """The first sequence with room for ``size`` ids, which then has that much less."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def pack(pieces: list[Piece], size: int = SEQUENCE) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``size`` ids, and the pieces left over, which hold fewer."""
    full, rest = [], []
    for doc, start, length in pieces:
        whole = length - length % size
        full += [[(doc, start + i, size)] for i in range(0, whole, size)]
        if length > whole:
            rest.append((doc, start + whole, length - whole))
    rest.sort(key=lambda p: (-p[2], p[0], p[1]))
    rooms = Rooms(len(rest), size)
    packed: list[list[Piece]] = []
    for piece in rest:
        i = rooms.take(piece[2])
        if i == len(packed):
            packed.append([])
        packed[i].append(piece)
    used = [sum(p[2] for p in sequence) for sequence in packed]
    order = sorted(range(len(packed)), key=lambda i: -used[i])
    taking, giving = 0, len(order) - 1
    while taking < giving:
        to, source = order[taking], order[giving]
        room = size - used[to]
        if not room:
            taking += 1
        elif not packed[source]:
            giving -= 1
        else:
            doc, start, length = packed[source].pop()
            moved = min(room, length)
            packed[to].append((doc, start, moved))
            used[to] += moved
            used[source] -= moved
            if moved < length:
                packed[source].append((doc, start + moved, length - moved))
    full += [packed[i] for i in order if used[i] == size]
    return full, [p for i in order if used[i] < size for p in packed[i]]


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces in sequences whose lengths are powers of two, which need no padding."""
    left, pieces = sum(p[2] for p in pieces), pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            doc, start, length = pieces.pop()
            taken = min(room, length)
            sequence.append((doc, start, taken))
            room -= taken
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
        yield sequence


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, size: int = SEQUENCE, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Pack the ids of ``documents`` (doc_id, text) into sequences of ``size``.

    A document's ids are followed by ``end_id``; a null or empty text has that
    id alone. Each row of ``documents`` is a document of its own, also when
    rows repeat or have no doc_id. Returns one row per piece: its document,
    the place in the document, its ids (little-endian unsigned 32-bit), the
    document's number of ids, its sequence and the place there. Sequences are
    full, or as long as a power of two at the end of a partition, so none
    needs padding. A worker holds the ids of one group at a time.
    """
    import_on_workers(documents.sparkSession)
    end = np.uint32(end_id).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens = word_tokens.load(tokenizer)
        sequence_id = TaskContext.get().partitionId() << 40
        names: list[int | None] = []
        ids: list[bytes] = []
        pieces: list[Piece] = []
        waiting = 0

        def rows(sequences):
            nonlocal sequence_id
            columns: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for doc, start, length in sequence:
                    row = names[doc], start, length, ids[doc][4 * start : 4 * (start + length)], len(ids[doc]) // 4, sequence_id, offset
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                sequence_id += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            docs = batch.column("doc_id").to_pylist()
            encoded = tokens.encode([t or "" for t in texts])
            for i in range(0, len(texts), 1024):
                for name, data in zip(docs[i : i + 1024], encoded[i : i + 1024], strict=True):
                    pieces.append((len(ids), 0, len(data) // 4 + 1))
                    names.append(name)
                    ids.append(data + end)
                    waiting += len(data) // 4 + 1
                if waiting >= group_tokens:
                    sequences, pieces = pack(pieces, size)
                    yield rows(sequences)
                    # What is left over joins the next group.
                    kept = sorted({p[0] for p in pieces})
                    place = {doc: k for k, doc in enumerate(kept)}
                    pieces = [(place[doc], start, length) for doc, start, length in pieces]
                    names, ids = [names[d] for d in kept], [ids[d] for d in kept]
                    waiting = sum(p[2] for p in pieces)
        sequences, pieces = pack(pieces, size)
        yield rows([*sequences, *powers_of_two(pieces)])

    dealt = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("dealt"))
    return dealt.repartition("dealt").sortWithinPartitions("dealt").select("doc_id", "text").mapInArrow(packed, SCHEMA)
