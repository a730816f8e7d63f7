"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

The leaves of a word's segment tree hold the merge rank of each adjacent pair,
its root the lowest rank and, among equals, the leftmost pair. A merge changes
three leaves, each repaired in logarithmic time, and the word is done when no
pair at the root can be merged. The trees of many words advance together as
numpy arrays. Every worker remembers the tokens of the words it has met, so a
corpus costs little more than splitting its texts.

Vocabularies are files of the ``tokenizers`` library with lower-casing, white
space dropped and a mark on the last symbol of a word. Nothing is trained here.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from arremate.llm.common import PLAIN_WORD, SPACE, by_size, table

VOCABULARY = "word_bpe_49k.json"
NONE = np.iinfo(np.int64).max
REMEMBERED = 600_000
CHUNK = re.compile(f"{PLAIN_WORD}|[^{SPACE}]+")


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where printable, else the next one from 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, self.mark = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names: list[str] = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        symbols = byte_symbols()
        self.inner = np.array([ids[s] for s in symbols])
        self.last = np.array([ids[s + self.mark] for s in symbols])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """(rank, position) of each pair as one number that orders by both; NONE if it never merges."""
        key = (left << 32) | right
        k = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[k] == key), (self.ranks[k] << 32) | at, NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, 4 bytes each."""
        out = [b""] * len(words)
        by_width: dict[int, list[int]] = defaultdict(list)
        for i, w in enumerate(words):
            if w:
                by_width[1 << max(0, len(w) - 1).bit_length()].append(i)
        for width, members in by_width.items():
            rows_at_once = max(1, (1 << 19) // width)
            for start in range(0, len(members), rows_at_once):
                group = members[start:start + rows_at_once]
                for i, tokens in zip(group, self._merge_rows([words[i] for i in group], width), strict=True):
                    out[i] = tokens
        return out

    def _merge_rows(self, words: list[bytes], width: int) -> list[bytes]:
        n = len(words)
        size = np.fromiter(map(len, words), np.int64, n)
        column = np.arange(width)
        used = column < size[:, None]
        symbols = np.zeros((n, width), np.uint8)
        symbols[used] = np.frombuffer(b"".join(words), np.uint8)
        # Column 0 and the last one are borders that never merge.
        token = np.full((n, width + 2), -1, np.int64)
        token[:, 1:-1] = np.where(used, np.where(column == size[:, None] - 1, self.last[symbols], self.inner[symbols]), -1)
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = self._rank(token[:, 1:-1], token[:, 2:], column)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def repair(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            node = leaf + width
            tree[rows, node] = value
            while width > 1 and node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.arange(n)
        while True:
            best = tree[rows, 1]
            rows, best = rows[best != NONE], best[best != NONE]
            if not len(rows):
                break
            at = (best & 0xFFFFFFFF) + 1
            gone = after[rows, at]
            follower, leader = after[rows, gone], before[rows, at]
            token[rows, at] = self.merged[best >> 32]
            token[rows, gone] = -1
            after[rows, at] = follower
            inside = follower <= width
            before[rows[inside], follower[inside]] = at[inside]
            repair(rows, gone - 1, NONE)
            right = np.where(inside, token[rows, np.minimum(follower, width + 1)], -1)
            repair(rows, at - 1, self._rank(token[rows, at], right, at - 1))
            led = leader > 0
            if led.any():
                r, a, p = rows[led], at[led], leader[led]
                repair(r, p - 1, self._rank(token[r, p], token[r, a], p - 1))
        kept = token[:, 1:-1]
        ends = (4 * np.cumsum((kept >= 0).sum(1))).tolist()
        ids = kept[kept >= 0].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, chunks: set[str]) -> None:
        """Remember the tokens of chunks of text without white space."""
        pieces, owner = [], []
        for chunk in chunks:
            found = self.pieces.findall(chunk)
            pieces += found
            owner.append((chunk, len(found)))
        distinct = dict.fromkeys(pieces)
        tokens = dict(zip(distinct, self.merge([p.encode("utf-8", "replace") for p in distinct]), strict=True))
        at = 0
        for chunk, n in owner:
            self.known[chunk] = tokens[pieces[at]] if n == 1 else b"".join([tokens[p] for p in pieces[at:at + n]])
            at += n

    @staticmethod
    def _chunks(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # Lower-case character by character: a final sigma is no exception here.
        return CHUNK.findall(text.lower() if "Σ" not in text else "".join(map(str.lower, text)))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; none for null or empty."""
        for some in by_size(texts):
            yield from self._encode(some)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # Special tokens are cut out first, so no chunk of ordinary text equals one.
        self.known.update({name: i.to_bytes(4, "little") for name, i in self.special.items()})
        split: list[list[str]] = []
        for text in texts:
            if self.specials and self.specials.search(text):
                parts = self.specials.split(text)  # every second part is a special token
                split.append([c for k, p in enumerate(parts) for c in ([p] if k % 2 else self._chunks(p))])
            else:
                split.append(self._chunks(text))
        self._learn(set().union(*split).difference(self.known))
        return (b"".join(map(self.known.__getitem__, chunks)) for chunks in split)

    def decode(self, ids: Iterable[bytes]) -> Iterator[str]:
        """Token names joined by spaces, as the vocabulary names no decoder."""
        name = self.names.__getitem__
        return (" ".join(map(name, np.frombuffer(b, "<u4").tolist())) for b in ids)


@lru_cache(maxsize=2)
def _coder(vocabulary: str) -> WordBpe:
    """One coder per worker and vocabulary, so that what it remembers is kept between tasks."""
    return WordBpe(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def with_tokens(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of every whole ``text``.

    ``token_ids`` is binary, 4 bytes an id, little-endian; null and empty texts
    have none. With ``decoded``, a column of that name holds the text decoded
    from them. All rows, repeated ones too, and all columns are kept; columns of
    these names are replaced. An empty table gives an empty one.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))  # a file of fixed size
    docs = docs.drop("token_ids", "n_tokens", *["decoded"] * decoded)
    added = [StructField("token_ids", BinaryType()), *[StructField("decoded", StringType())] * decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            start = 0
            for texts in by_size(batch.column("text").to_pylist()):  # small batches out, as ids take more room than text
                ids = list(coder.encode(texts))
                new = [pa.array(ids, pa.binary()), *[pa.array(coder.decode(ids), pa.string())] * decoded]
                part = batch.slice(start, len(texts))
                start += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *(f.name for f in added)])

    return (docs.mapInArrow(run, StructType([*docs.schema, *added]))
            .withColumn("n_tokens", (F.length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return (with_tokens(table(spark, folder, "documents").select("doc_id", "text"), decoded=True)
            .select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))
