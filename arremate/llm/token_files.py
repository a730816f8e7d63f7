"""Token ids of a corpus in compressed files, by asymmetric numeral systems.

File format: Parquet rows that each hold one block of whole documents in
ascending id order. All blocks share one frequency table, counted over the
whole corpus and stored beside them. Within a block the tokens are dealt over
interleaved range coders whose final states are the block's checkpoint, so any
block can be decoded by itself and by any task; a checksum guards its tokens.

Texts are tokenized once. What is staged and sorted afterwards are compressed
ids, and only the frequency table (one row per id of the vocabulary) and one
row per output partition ever meet in one place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arremate.llm.common import PLAIN_WORD, SPACE, by_size, stage, table
from arremate.session import fresh_dir

VOCABULARY = "byte_bpe_50k.json"
END = 2
SCALE_BITS = 20
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)
LANES = 1024
BLOCK_TOKENS = 1 << 18
REMEMBERED = 600_000

#: Where the tokenizer's own word pattern can always be cut: words with one space before them, and white space.
CHUNK = re.compile(f" ?{PLAIN_WORD}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class ChunkTokenizer:
    """The ``tokenizers`` library, asked once for every chunk of text that a worker meets."""

    def __init__(self, vocabulary: str):
        self.library = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.kind = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.newline = self.library.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}

    def _learn(self, chunks: list[str]) -> None:
        alone = [c for c in chunks if c.isspace() or "\n" in c]
        for c in alone:
            self.known[c] = self._whole(c)
        rest = [c for c in chunks if c not in self.known]
        groups = [rest[i:i + 1000] for i in range(0, len(rest), 1000)]
        # A line feed is a token of its own before any word, so it parts the chunks of one call.
        for group, found in zip(groups, self.library.encode_batch_fast(
                ["\n".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, self.kind)
            cuts = np.flatnonzero(ids == self.newline).tolist()
            raw, width = ids.tobytes(), self.kind.itemsize
            for chunk, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)], strict=True):
                self.known[chunk] = raw[(a + 1) * width:b * width]

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as packed integers of ``kind``."""
        for some in by_size(texts):
            if len(self.known) > REMEMBERED:
                self.known.clear()
            split = [None if any(s in t for s in self.special) else CHUNK.findall(t) for t in some]
            self._learn(list(set().union(*filter(None, split)).difference(self.known)))
            for text, chunks in zip(some, split, strict=True):
                yield self._whole(text) if chunks is None else b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> ChunkTokenizer:
    return ChunkTokenizer(vocabulary)


class FrequencyTable:
    """Token frequencies that sum to 2**SCALE_BITS; every counted token keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        total, whole = counts.sum(), 1 << SCALE_BITS
        share = np.where(counts > 0, np.maximum(1, np.floor(counts * (whole / max(total, 1)))), 0).astype(np.int64)
        order = np.argsort(-share, kind="stable")
        over = int(share.sum()) - whole
        while over > 0:  # many rare tokens were rounded up: the frequent ones give way
            cut = np.minimum(share[order] - 1, np.maximum(1, share[order] * over // whole)).clip(0)
            cut = np.minimum(cut, np.maximum(0, over - np.cumsum(cut) + cut))
            share[order] -= cut
            over -= int(cut.sum())
        if total:
            share[order[0]] -= over
        self.share = share.astype(np.uint64)
        self.first = (np.cumsum(share) - share).astype(np.uint64)
        self.token = np.repeat(np.arange(len(share), dtype=np.uint32), share)

    def encode(self, tokens: np.ndarray) -> tuple[bytes, bytes]:
        """(final coder states, words) of a block."""
        lanes = min(LANES, max(1, len(tokens)))
        state = np.full(lanes, LOW)
        share, first = self.share[tokens], self.first[tokens]
        limit = share << np.uint64(63 - SCALE_BITS)
        written = []
        for at in range((len(tokens) - 1) // lanes * lanes, -1, -lanes) if len(tokens) else ():
            f, c, top = share[at:at + lanes], first[at:at + lanes], limit[at:at + lanes]
            x = state[:len(f)]
            full = x >= top
            written.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD_BITS, x)
            quotient = x // f
            state[:len(f)] = (quotient << np.uint64(SCALE_BITS)) + (x - quotient * f) + c
        return state.astype("<u8").tobytes(), np.concatenate([*written[::-1], np.empty(0, "<u4")]).tobytes()

    def decode(self, n: int, states: bytes, words: bytes) -> np.ndarray:
        """The ``n`` tokens of a block."""
        state = np.frombuffer(states, "<u8").copy()
        stream, read, lanes = np.frombuffer(words, "<u4"), 0, len(state)
        out = np.empty(n, np.uint32)
        mask = np.uint64((1 << SCALE_BITS) - 1)
        for at in range(0, n, lanes):
            x = state[:min(lanes, n - at)]
            slot = x & mask
            token = self.token[slot]
            out[at:at + lanes] = token
            x = self.share[token] * (x >> np.uint64(SCALE_BITS)) + slot - self.first[token]
            short = np.flatnonzero(x < LOW)
            x[short] = (x[short] << WORD_BITS) | stream[read:read + len(short)]
            read += len(short)
            state[:len(x)] = x
        return out


BLOCK_SCHEMA = ("part int, first_token long, n_tokens long, crc32 long, "
                "doc_ids array<long>, doc_tokens array<long>, states binary, words binary")


def write_tokens(docs: DataFrame, folder: str, vocabulary: str, end: int | None = END) -> None:
    """Tokenize ``doc_id``, ``text`` and write the blocks and the frequency table below ``folder``.

    ``vocabulary`` is the JSON text of a vocabulary file. A null text counts as
    empty; ``end`` closes every document. Rows with equal ids stay separate, in
    the order of their tokens; a null id comes first. An empty table gives
    files without blocks.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)  # a file of fixed size
    probe = _tokenizer(vocabulary)
    kind, size = probe.kind, probe.library.get_vocab_size()
    closing = b"" if end is None else np.array([end], kind).tobytes()

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for rows in batches:
            ids = _tokenizer(sent.value).encode(rows["text"])
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "ids": [pack(i + closing) for i in ids]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, total = zstandard.ZstdDecompressor().decompress, np.zeros(size, np.int64)
        for rows in batches:
            for packed in rows["ids"]:
                total += np.bincount(np.frombuffer(unpack(packed), kind), minlength=size) if len(packed) > 4000 else 0
            small = [unpack(p) for p in rows["ids"] if len(p) <= 4000]
            total += np.bincount(np.frombuffer(b"".join(small), kind), minlength=size)
        yield pd.DataFrame({"token": np.flatnonzero(total), "count": total[total > 0]})

    staged = stage(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tokenize, "doc_id long, ids binary"), "tokens")
    counted = (staged.select("ids").mapInPandas(count, "token int, count long")
               .groupBy("token").agg(F.sum("count").alias("count")))
    counted.write.parquet(f"{folder}/frequencies")
    frequencies = spark.sparkContext.broadcast(read_frequencies(spark, folder, size))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack, part, start = zstandard.ZstdDecompressor().decompress, TaskContext.get().partitionId(), 0
        ids, held, n = [], [], 0

        def block() -> pd.DataFrame:
            raw = b"".join(held)
            tokens = np.frombuffer(raw, kind)
            states, words = frequencies.value.encode(tokens)
            return pd.DataFrame({
                "part": [part], "first_token": [start], "n_tokens": [len(tokens)], "crc32": [zlib.crc32(raw)],
                "doc_ids": [ids], "doc_tokens": [[len(h) // kind.itemsize for h in held]],
                "states": [states], "words": [words]})

        for rows in batches:
            for doc_id, packed in zip(rows["doc_id"].astype(object), rows["ids"], strict=True):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                held.append(unpack(packed))
                n += len(held[-1]) // kind.itemsize
                if n >= BLOCK_TOKENS:
                    yield block()
                    start, ids, held, n = start + n, [], [], 0
        if held:
            yield block()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (staged.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInPandas(encode, BLOCK_SCHEMA)
     .write.option("compression", "uncompressed").parquet(f"{folder}/blocks"))


def read_frequencies(spark: SparkSession, folder: str, size: int | None = None) -> FrequencyTable:
    """The shared table: at most one row per id of the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").toPandas()
    counts = np.zeros(max(size or 0, int(rows["token"].max()) + 1 if len(rows) else 1), np.int64)
    counts[rows["token"]] = rows["count"]
    return FrequencyTable(counts)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of :func:`write_tokens`: ``doc_id``, ``start`` (tokens before it), ``tokens`` (binary, 4 bytes each).

    Every block is decoded by itself; one that fails its checksum raises an error.
    """
    frequencies = spark.sparkContext.broadcast(read_frequencies(spark, folder))
    blocks = spark.read.parquet(f"{folder}/blocks")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for b in rows.itertuples():
                tokens = frequencies.value.decode(b.n_tokens, b.states, b.words)
                if b.crc32 not in (zlib.crc32(tokens.astype("<u2").tobytes()), zlib.crc32(tokens.astype("<u4").tobytes())):
                    raise ValueError(f"block {b.part}/{b.first_token} is damaged")
                ends = np.cumsum(b.doc_tokens)
                raw = tokens.astype("<u4").tobytes()
                starts = ends - b.doc_tokens
                yield pd.DataFrame({
                    "part": b.part, "doc_id": pd.array([None if pd.isna(i) else int(i) for i in b.doc_ids], "Int64"),
                    "start": starts + b.first_token,
                    "tokens": [raw[4 * s:4 * e] for s, e in zip(starts, ends, strict=True)]})

    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = sizes.select(F.col("part").alias("of"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return (blocks.mapInPandas(decode, "part int, doc_id long, start long, tokens binary")
            .join(F.broadcast(before), F.col("part") == F.col("of"))  # one row per output partition
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "tokens"))


def read_vocabulary(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens to compressed files and describe what is read back."""
    target = fresh_dir(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), target, read_vocabulary())
    return read_tokens(spark, target).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
