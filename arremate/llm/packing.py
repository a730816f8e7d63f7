"""Packs documents into training sequences of equal length with almost no padding.

Documents are cut into full sequences; what is left of each is packed by
Karmarkar-Karp differencing with many parts: every rest starts as a partition of
its own, and the two partitions with the largest imbalance are merged, the fullest
windows of one with the emptiest of the other, until one partition of near-equal
windows is left. If a window exceeds the capacity, the number of windows rises.
The windows gained by that are then cut up to fill the gaps of the others.

Every task packs its own documents, a bounded number of tokens at a time, so
nothing is shuffled and no document or source can be too frequent.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate.llm.bpe import WordBpe, read_vocabulary
from arremate.llm.common import table

LENGTH = 2048
#: Marks the end of a document.
END_ID = 1
#: Tokens of documents that are packed together: some 250 windows.
TOKENS_AT_ONCE = 250 * LENGTH

PIECE_SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _coder(vocabulary: str) -> WordBpe:
    """One coder per worker and vocabulary, so that the words it remembers are kept between tasks."""
    return WordBpe(vocabulary)


def near_equal_windows(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Deal ``sizes`` into ``windows`` parts by differencing: (sum, positions) of each non-empty part.

    Partitions are kept as their non-empty windows, fullest first, so merging small ones is cheap. Ties
    fall to the partition made earlier.
    """
    if not sizes:
        return []
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    if windows == 1:
        return [(sum(sizes), list(range(len(sizes))))]
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        first, second = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        # The fullest windows of one meet the emptiest of the other.
        apart = max(0, windows - len(second))
        merged = first[:apart] + second[:max(0, windows - len(first))]
        shared = len(first) + len(second) - windows
        if shared > 0:
            merged += [(a + b, x + y) for (a, x), (b, y) in
                       zip(first[len(first) - shared:], reversed(second[len(second) - shared:]), strict=True)]
        merged.sort(key=lambda w: -w[0])
        emptiest = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (emptiest - merged[0][0], made, merged))
        made += 1
    return heap[0][2]


def pack(sizes: list[int], capacity: int = LENGTH) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (position in ``sizes``, start, length) that hold all of ``sizes``.

    All sequences are full but the last few, whose lengths are powers of two.
    """
    total = sum(sizes)
    count, step = -(-total // capacity), 1
    windows = near_equal_windows(sizes, count) if count else []
    while windows and windows[0][0] > capacity:
        count, step = count + step, 2 * step
        windows = near_equal_windows(sizes, count)
    full = total // capacity
    kept = [[(i, 0, sizes[i]) for i in members] for _, members in windows[:full]]
    spare = [(i, 0, sizes[i]) for _, members in windows[full:] for i in members]

    def take(room: int) -> Iterator[tuple[int, int, int]]:
        while room:
            i, start, length = spare.pop()
            if length > room:
                spare.append((i, start + room, length - room))
                length = room
            room -= length
            yield i, start, length

    for pieces in kept:
        pieces += take(capacity - sum(length for _, _, length in pieces))
    rest = total - full * capacity
    return kept + [list(take(1 << bit)) for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _packed(rests: list[tuple[int, int, bytes]], capacity: int, sequence: int) -> list[tuple]:
    """Rows of the pieces that hold ``rests``; sequences are numbered from ``sequence``."""
    rows = []
    for number, pieces in enumerate(pack([len(ids) // 4 for _, _, ids in rests], capacity), sequence):
        offset = 0
        for i, start, length in pieces:
            doc, before, ids = rests[i]
            rows.append((doc, before + start, length, ids[4 * start:4 * (start + length)],
                         before + len(ids) // 4, number, offset))
            offset += length
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_SCHEMA.split(",")]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.binary() if name == "token_ids" else pa.int64())
         for name, column in zip(names, zip(*rows, strict=True), strict=True)], names)


def packed_sequences(docs: DataFrame, capacity: int = LENGTH, path: str | None = None) -> DataFrame:
    """Every document's tokens, in pieces that make up sequences of at most ``capacity`` tokens.

    A document is its ``text`` in tokens followed by one end mark; null and empty texts are the mark alone.
    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``token_ids`` (4 bytes each,
    little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequences shorter than
    ``capacity`` have a power of two as their length. Repeated rows are packed each; other columns are left
    out. An empty table gives no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))  # a file of fixed size
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rests: list[tuple[int, int, bytes]] = []  # document, where the rest starts, its tokens
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for doc, ids in zip(batch.column("doc_id").to_pylist(), _coder(vocabulary.value).encode(texts), strict=True):
                ids += end
                tokens = len(ids) // 4
                cut = tokens - tokens % capacity
                for start in range(0, cut, capacity):
                    rows.append((doc, start, capacity, ids[4 * start:4 * (start + capacity)], tokens, sequence, 0))
                    sequence += 1
                if cut < tokens:
                    rests.append((doc, cut, ids[4 * cut:]))
                held += tokens
                if held >= TOKENS_AT_ONCE:
                    yield _batch(rows + _packed(rests, capacity, sequence))
                    sequence += len(rests) + capacity.bit_length()
                    rests, rows, held = [], [], 0
        if held:
            yield _batch(rows + _packed(rests, capacity, sequence))

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents and their places, with a checksum of their tokens."""
    pieces = packed_sequences(table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
