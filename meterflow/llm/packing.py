"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents end with a separator token and are cut only when they are longer than
a sequence. The pieces are dealt evenly over tasks of a bounded number of
pieces; each task packs its pieces in order of falling length into the
tightest open sequence, found in a segment tree over the remaining room. Tasks
hold lengths only, never texts or ids, and waste at most a few sequences each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import in_small_batches
from meterflow.llm.bpe import library_encoder, vocabulary_path

SEQUENCE_LENGTH = 2048
SEPARATOR = 0
# Pieces that one task packs together at most, about 100 bytes each.
PIECES_PER_TASK = 100_000

PIECE_TYPES = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids_crc32": pa.int64(),
}
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


class RoomTree:
    """Open sequences by remaining room: the tightest fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._size)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self._open[room].append(sequence)
        node = room + self._size
        while node:
            self._count[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the sequence with the least room of at least ``length``;
        gives its room and number, or None when nothing fits."""
        count, node = self._count, length + self._size
        if not count[node]:
            # Up to the first right neighbour that holds a sequence, then down
            # its left edge.
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node *= 2
                if not count[node]:
                    node += 1
        room = node - self._size
        while node:
            count[node] -= 1
            node >>= 1
        return room, self._open[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length, longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take(length) if length < capacity else None
        if found is None:
            found, opened = (capacity, opened), opened + 1
        room, number = found
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            tree.add(room - length, number)
    return sequence, offset


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_LENGTH, path: str | None = None) -> DataFrame:
    """The pieces of each document's ids and separator, at most ``capacity`` long."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = library_encoder(vocabulary_path(path)), np.uint32(SEPARATOR).tobytes()
        for docs in batches:
            rows = []
            encoded = own.encode_all(docs["text"].to_pylist())
            for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoded, strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * len(PIECE_TYPES)
            arrays = [pa.array(c, t) for c, t in zip(columns, PIECE_TYPES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=list(PIECE_TYPES))
        own.forget()

    return in_small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    path: str | None = None,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Every document's pieces with their sequence and their place in it.

    A NULL or empty text is a single separator. Repeated rows and repeated or
    NULL ids are packed like any other row; an empty table gives no rows. The
    places in a sequence start at 0 and leave no gap. Sequence numbers are unique
    but not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(batches, pa.schema(PIECE_TYPES.items()))
        sequence, offset = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 40
        yield from (
            pieces.append_column("sequence_id", pa.array(sequence + first))
            .append_column("offset", pa.array(offset))
            .to_batches()
        )

    pieces = token_pieces(docs, capacity, path).checkpoint()
    tasks = -(-max(pieces.count(), 1) // pieces_per_task)
    return pieces.repartition(tasks).mapInArrow(pack, PACKED_SCHEMA)
