"""Pack documents into as few fixed-length training sequences as possible.

Documents are cut into pieces of at most ``capacity`` tokens. Groups of pieces
are packed side by side by best-fit decreasing. Dual-feasible functions give a
lower bound on the sequences that a group needs and so certify its result: a
group that needs no more is final but for its emptiest sequence, the others
give back more. The documents given back form new groups and are packed again,
until one group holds them all or packing them again no longer leaves fewer.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.encoding import broadcast_ranks, encoding
from tripmart.llm.scratch import stored

CAPACITY = 2048
#: Pieces that one task packs at once.
GROUP_PIECES = 50_000
END_OF_TEXT = 0

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, slot long"
)
PLACED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, released boolean"


def token_pieces(
    documents: DataFrame, capacity: int = CAPACITY, ranks_path: str | None = None
) -> DataFrame:
    """Each document's pieces: where they start, their length and the CRC-32 of their ids.

    A document is its token ids and an end id; a null or empty text is the end id
    alone. Only a document longer than ``capacity`` is cut: its last pieces are full
    and its first one takes the rest. ``slot`` deals pieces out evenly, also where one
    doc_id recurs.
    """
    ranks = broadcast_ranks(documents.sparkSession, ranks_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(ranks.value).encode, allowed_special="all")
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc_id, text, slot in zip(*(column.to_pylist() for column in batch.columns)):
                ids = array("I", encode(text) if text else ())
                ids.append(END_OF_TEXT)
                packed = memoryview(ids.tobytes())
                end = (len(ids) - 1) % capacity + 1
                start = number = 0
                while start < len(ids):
                    crc = zlib.crc32(packed[4 * start : 4 * end])
                    row = (doc_id, number, start, end - start, crc, slot + 7919 * number)
                    for column, value in zip(out, row):
                        column.append(value)
                    start, end, number = end, end + capacity, number + 1
            yield pa.record_batch(
                [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32())]
                + [pa.array(column, pa.int64()) for column in out[2:]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "slot"],
            )

    slot = F.monotonically_increasing_id().alias("slot")
    rows = documents.select(F.col("doc_id").cast("long"), "text", slot)
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def sequences_needed(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    The best bound over two families of dual-feasible functions: one rounds large
    pieces up to a whole sequence and drops as small ones as fit beside them, the
    other rounds lengths to multiples of ``capacity / k``.
    """
    if not len(lengths):
        return 0
    number = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    best = int(-(-(number * size).sum() // capacity))
    for least in range(1, capacity // 2 + 1, max(1, capacity // 128)):
        rounded = np.where(size > capacity - least, capacity, np.where(size < least, 0, size))
        best = max(best, int(-(-(number * rounded).sum() // capacity)))
    for k in range(1, 21):
        scaled = size * (k + 1)
        # In units of capacity * k, so that the sums stay whole numbers.
        rounded = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, int(-(-(number * rounded).sum() // (capacity * k))))
    return best


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int = CAPACITY
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset there, and each sequence's free room.

    Longest pieces go first, each into the sequence with the least room that takes it.
    """
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                rooms ^= 1 << free
        else:
            free, chosen = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i] = chosen, capacity - free
        room[chosen] = left = free - length
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, np.array(room, dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece: adds ``sequence_id`` and ``offset`` to the columns of ``token_pieces``.

    Sequences have no gaps between their pieces. A table without rows gives no rows.
    """

    def place(last: bool, first_id: int):
        def placed(key: tuple, table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            sequence, offset, room = best_fit_decreasing(lengths, capacity)
            extra = len(room) - sequences_needed(lengths, capacity)
            given_back = np.zeros(len(room), dtype=bool)
            if not last:
                emptiest = np.argsort(-room, kind="stable")[: 1 + 8 * extra]
                given_back[emptiest[room[emptiest] > 0]] = True
            ids = first_id + (key[0].as_py() << 20) + sequence
            for name, column in (("sequence_id", ids), ("offset", offset), ("released", given_back[sequence])):
                table = table.append_column(name, pa.array(column))
            return table.drop_columns(["part"])

        return placed

    final = []
    waiting = stored(pieces)
    left = waiting.count()
    before = 2 * left
    for turn in count():
        groups = -(-left // group_pieces)
        last = groups <= 1 or left > 0.9 * before
        part = F.pmod(F.xxhash64("slot", F.lit(turn)), F.lit(max(groups, 1)))
        done = stored(
            waiting.withColumn("part", part)
            .groupBy("part")
            .applyInArrow(place(last, turn << 56), PLACED_SCHEMA)
        )
        final.append(done.filter(~F.col("released")))
        if last:
            break
        waiting = done.filter("released").select(*pieces.columns)
        before, left = left, waiting.count()
    packed = final[0]
    for more in final[1:]:
        packed = packed.unionByName(more)
    return packed.drop("released", "slot")


def pack_documents(
    documents: DataFrame, capacity: int = CAPACITY, ranks_path: str | None = None
) -> DataFrame:
    """Cut and place all documents; see ``token_pieces`` and ``pack``."""
    return pack(token_pieces(documents, capacity, ranks_path), capacity)
