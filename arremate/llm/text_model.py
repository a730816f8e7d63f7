"""Text probabilities by context-tree weighting over byte contexts.

Each byte is coded as eight binary decisions. For every decision there is a node for the
bytes before it at each depth up to ``DEPTH``, across the borders of words; the
Krichevsky-Trofimov estimate of each node is mixed with those of its deeper nodes by how
well either explains the training texts.

What is counted grows with the corpus and is never held in one place. Texts are put
together in blocks of bounded size. Each block sends its distinct byte sequences, sorted
and compressed, to the tasks that own their last two context bytes, and with them all
nodes from there on. These add up the counts of all blocks, weigh their part of the tree
and send every block the code lengths of its sequences. Token counts travel the same way.
Only the nodes of the two lowest depths, a table of fixed size, are known to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arremate.llm.common import stage, table

DEPTH = 7  # at most 7, as a sequence with its byte must fit in 64 bits
END = 0xFF  # ends a text; no byte of UTF-8
BLOCK_BYTES = 8_000_000
#: Fewest parts that sequences are dealt into, by their last two context bytes.
PARTS = 64
WORD_PARTS = 16

BYTE = np.uint64(255)


# ------------------------------------------------------------- packed arrays

#: Texts are written once and moved once, so they are worth a little more time.
TEXT_CODEC = pa.Codec("zstd", compression_level=6)
#: Bits of a code length that are dropped: 16 remain for its digits, about five decimal ones.
DROPPED = np.uint32(8)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; its first bytes hold the item count. Bytes of equal weight stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def rounded(lengths: np.ndarray) -> np.ndarray:
    """Code lengths as 32-bit numbers, rounded to the digits that are kept."""
    bits = lengths.astype(np.float32).view(np.uint32) + (np.uint32(1) << (DROPPED - np.uint32(1)))
    return (bits >> DROPPED << DROPPED).view(np.float32)


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    n, width = int.from_bytes(packed[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


# ------------------------------------------------------------------- the tree

def sequences(text: bytes) -> np.ndarray:
    """For each byte: the bytes before it, the nearest in the highest place, and itself in the lowest.

    Before the beginning of a text all bytes are ``END``.
    """
    now = np.frombuffer(text, np.uint8)
    # The eight bytes before each one, read as one number: the nearest is its highest byte.
    keys = np.ndarray(len(now), "<u8", bytes([END]) * 8 + text, strides=(1,)) >> np.uint64(8 * (8 - DEPTH))
    keys <<= np.uint64(8 * (8 - DEPTH))
    keys |= now
    ends = np.flatnonzero(now == END)
    for since in range(1, DEPTH):  # what stands before the end of an earlier text is no context
        ends = ends[ends + since < len(now)]
        keys[ends + since] |= np.uint64((1 << 8 * (8 - since)) - (1 << 8 * (8 - DEPTH)))
    return keys


def distinct_values(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]]


def encoded(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """For each value its place among the distinct ones, and those."""
    found = values.dictionary_encode()
    return found.indices.to_numpy(), found.dictionary


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        small, x = np.log(x * (x + 1) * (x + 2) * (x + 3)), x + 4
        return (x - 0.5) * np.log(x) - x + np.log(2 * np.pi) / 2 + 1 / (12 * x) - small

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def low_nodes(pairs: np.ndarray) -> np.ndarray:
    """Probability of a one at every decision (column) after every byte (row), from contexts of no byte and one byte.

    ``pairs`` counts each byte after each other one, 256 by 256.
    """
    ones, all_ = np.zeros((256, 256)), np.zeros((256, 256))
    following = np.arange(256)
    for k in range(8):
        node = (256 | following) >> (8 - k)
        for counts, used in ((all_, following >= 0), (ones, following >> (7 - k) & 1 == 1)):
            np.add.at(counts.T, node[used], pairs.T[used])
    own = _log_estimate((all_ - ones).sum(0), ones.sum(0))
    deeper = _log_estimate(all_ - ones, ones).sum(0)
    weight = np.exp(own - np.logaddexp(own, deeper))
    return weight * (ones.sum(0) + 0.5) / (all_.sum(0) + 1) + (1 - weight) * (ones + 0.5) / (all_ + 1)


def code_lengths(keys: np.ndarray, counts: np.ndarray, low: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each sequence after the bytes before it.

    ``keys`` are distinct, sorted and hold all sequences that share their last two context bytes with any
    of them; ``counts`` tell how often each occurs in training.
    """
    following, total = (keys & BYTE).astype(np.int64), np.zeros(len(keys))
    for k in range(8):
        # In the order of decision node, then context, every node of every depth is one run of rows.
        node = (256 | following) >> (8 - k)
        order = np.argsort(node.astype(np.uint8), kind="stable")
        node, one, count, context = node[order], (following >> (7 - k) & 1)[order], counts[order], keys[order]
        apart, new = context[1:] ^ context[:-1], node[1:] != node[:-1]
        depths, deeper = [], None
        for depth in range(DEPTH, 1, -1):
            begins = np.flatnonzero(np.r_[True, new | (apart >> np.uint64(8 * (8 - depth)) != 0)])
            n, ones = np.add.reduceat(count, begins), np.add.reduceat(count * one, begins)
            own = _log_estimate(n - ones, ones)
            if deeper is None:
                weight, mixed = np.ones(len(begins)), own
            else:
                below = np.add.reduceat(deeper[1], np.searchsorted(deeper[0], begins))
                both = np.logaddexp(own, below)
                weight, mixed = np.exp(own - both), both - np.log(2)
            deeper = begins, mixed
            rows = np.diff(np.r_[begins, len(keys)])
            depths.append((rows, weight, (ones + 0.5) / (n + 1)))
        rest, chance = np.ones(len(keys)), np.zeros(len(keys))
        for rows, weight, estimate in reversed(depths):
            share = rest * np.repeat(weight, rows)
            chance += share * np.repeat(estimate, rows)
            rest -= share
        # Where training never came to a decision after these two bytes, the lower nodes tell.
        chance = np.where(np.repeat(n > 0, depths[-1][0]), chance, low[(context >> np.uint64(56)).astype(np.int64), node])
        total[order] += np.log10(np.where(one == 1, chance, 1 - chance))
    return total


# --------------------------------------------------------------------- blocks

BLOCK = "block long, doc_ids array<long>, training array<boolean>, text binary, length long, tokens long, pairs array<struct<pair: int, n: long>>"


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of one task in blocks: lower-cased, words parted by one space, each text followed by ``END``."""
    def block(number: int, docs: list, training: list, texts: list[bytes]) -> pd.DataFrame:
        text = b"".join(texts)
        used = np.frombuffer(b"".join([t for t, use in zip(texts, training, strict=True) if use]), np.uint8).astype(np.int64)
        before = np.r_[END, used[:-1]] if len(used) else used
        pairs = np.bincount(before << 8 | used, minlength=1)
        found = np.flatnonzero(pairs)
        # Words and ends: one more than there are spaces, and another one in texts that are not empty.
        tokens = int(((used == 32) | (used == END)).sum() + ((used == END) & (before != END)).sum())
        return pd.DataFrame({"block": [number], "doc_ids": [docs], "training": [training],
                             "text": [TEXT_CODEC.compress(text, asbytes=True)], "length": [len(text)], "tokens": [tokens],
                             "pairs": [[{"pair": p, "n": n} for p, n in zip(found.tolist(), pairs[found].tolist(), strict=True)]]})

    docs, training, texts, size = [], [], [], 0
    for rows in batches:
        for number, doc, use, text in rows.itertuples(index=False):
            if not texts:
                first = number
            texts.append(b" ".join((text or b"").replace(b"\xff", b"?").lower().split()) + b"\xff")
            docs.append(None if pd.isna(doc) else int(doc))
            training.append(bool(use))
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield block(first, docs, training, texts)
                docs, training, texts, size = [], [], [], 0
    if texts:
        yield block(first, docs, training, texts)


class _Tokens:
    """The tokens of a block: distinct ones, and which one stands at each place. The end of a text is ``END``."""

    def __init__(self, text: bytes):
        text = text.replace(b"\xff", b" \xff ")
        borders = np.r_[0, np.flatnonzero(np.frombuffer(text, np.uint8) == 32) + 1]
        # Each token with the space after it; between an end and an empty text there is only a space.
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(borders) - 1,
                                                 [None, pa.py_buffer(borders), pa.py_buffer(text)])
        self.at, words = encoded(found.filter(pa.array(np.diff(borders) > 1)))
        words = words.to_pylist()
        self.ends = self.at == words.index(b"\xff ")
        keys = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def texts(self) -> np.ndarray:
        """The number of the text that each token belongs to."""
        return np.cumsum(self.ends) - self.ends


def _part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Sequences go by their last two context bytes."""
    return ((keys >> np.uint64(48)) * np.uint64(40503) % np.uint64(65537) % np.uint64(parts)).astype(np.int64)


REQUEST = "part int, block long, keys binary, counts binary"


def _requests(parts: int):
    """The distinct sequences and tokens of each block with their training counts, by the part that owns them."""
    def dealt(block: int, keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(part, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True])
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = order[a:b]
            yield int(part[own[0]]), block, pack_sorted(keys[own]), pack(counts[own].astype(np.uint32))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block, training, packed, length in rows.itertuples(index=False):
                text, use = pa.decompress(packed, length, "zstd", asbytes=True), np.asarray(training, bool)
                ends = np.flatnonzero(np.frombuffer(text, np.uint8) == END) + 1
                at = sequences(text)
                used, times = np.unique(at[np.repeat(use, np.diff(ends, prepend=0))], return_counts=True)
                keys = distinct_values(at)
                counts = np.zeros(len(keys), np.int64)
                counts[np.searchsorted(keys, used)] = times
                del at
                out = list(dealt(block, keys, counts, _part_of(keys, parts)))
                tokens = _Tokens(text)
                counts = np.bincount(tokens.at, use[tokens.texts()], len(tokens.keys))[tokens.order]
                out += dealt(block, tokens.keys, counts, -1 - (tokens.keys % np.uint64(WORD_PARTS)).astype(np.int64))
                yield pd.DataFrame(out, columns=["part", "block", "keys", "counts"])

    return run


ANSWER = "part int, block long, known binary, distinct long"


def _answers(low: np.ndarray):
    """Add up the counts of one part and tell every block what it asked for: code lengths, or the counts of tokens."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [unpack_sorted(k) for k in rows["keys"]]
        keys = distinct_values(np.concatenate(asked))
        counts = np.zeros(len(keys))
        places = [np.searchsorted(keys, k) for k in asked]
        for place, packed in zip(places, rows["counts"], strict=True):
            counts[place] += unpack(packed, np.uint32)
        part = int(rows["part"].iloc[0])
        known = counts if part < 0 else rounded(code_lengths(keys, counts, low))
        return pd.DataFrame({"part": part, "block": rows["block"], "known": [pack(known[p]) for p in places],
                             "distinct": [int((counts > 0).sum()) if part < 0 else 0, *[0] * (len(rows) - 1)]})

    return run


SCORED = ("doc_id long, training boolean, n_tokens long, n_known long, base_sum double, score double, "
          "bits_per_byte double, distinct long")


def _scores(parts: int):
    """Sum up what the answers say about the texts of one block."""
    def gathered(answers: pd.DataFrame, part: np.ndarray, dtype: type) -> np.ndarray:
        out = np.zeros(len(part))
        order = np.argsort(part, kind="stable")
        known = {int(p): k for p, k in zip(answers["part"], answers["known"], strict=True)}
        present = part[order][np.flatnonzero(np.r_[True, np.diff(part[order]) != 0])]
        out[order] = np.concatenate([unpack(known[int(p)], dtype) for p in present])
        return out

    def run(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        (block,) = blocks.itertuples(index=False)
        text = pa.decompress(block.text, block.length, "zstd", asbytes=True)
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == END) + 1
        sizes = np.diff(ends, prepend=0)
        at, keys = encoded(pa.array(sequences(text)))
        keys = keys.to_numpy()
        order = np.argsort(keys)
        lengths = np.zeros(len(keys))
        lengths[order] = gathered(answers, _part_of(keys[order], parts), np.float32)
        score = np.add.reduceat(lengths[at], ends - sizes)
        del at, keys, order
        tokens = _Tokens(text)
        counts = np.zeros(len(tokens.keys))
        counts[tokens.order] = gathered(answers, -1 - (tokens.keys % np.uint64(WORD_PARTS)).astype(np.int64), np.float64)
        owner, times = tokens.texts(), counts[tokens.at]
        return pd.DataFrame({
            "doc_id": pd.array(block.doc_ids, "Int64"), "training": block.training, "n_tokens": np.bincount(owner),
            "n_known": np.bincount(owner, times > 0).astype(np.int64), "base_sum": np.bincount(owner, np.log10(times + 1)),
            "score": score, "bits_per_byte": -score / np.log10(2) / sizes,
            "distinct": [int(answers["distinct"].sum()), *[0] * (len(sizes) - 1)]})

    return run


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text with a model of those for which ``training`` holds or is null.

    ``docs`` has ``doc_id`` and ``text``; further columns are ignored. Tokens are words of
    lower-cased (A-Z) text and one end; a null text is empty, and white space between words counts as
    one space. Returns one row per input row: ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens met
    in training), ``train_tokens``, ``base_score`` (log10 probability by add-one token counts), ``score`` (by
    the context tree) and ``bits_per_byte``. An empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                        F.coalesce(training, F.lit(True)).alias("training"), F.col("text").cast("binary"))
    blocks = stage(texts.mapInPandas(_blocks, BLOCK), "text-blocks")
    size = blocks.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    parts, tokens = min(1 << 16, max(PARTS, size[0])), size[1] or 0
    pairs = np.zeros(1 << 16)
    for pair, n in blocks.select(F.inline("pairs")).groupBy("pair").agg(F.sum("n")).collect():  # 65,536 rows at most
        pairs[pair] = n
    low = docs.sparkSession.sparkContext.broadcast(low_nodes(pairs.reshape(256, 256)))
    requests = blocks.select("block", "training", "text", "length").mapInPandas(_requests(parts), REQUEST)
    answers = requests.groupBy("part").applyInPandas(lambda rows: _answers(low.value)(rows), ANSWER)
    scored = stage(blocks.select("block", "doc_ids", "training", "text", "length").groupBy("block")
                   .cogroup(answers.groupBy("block")).applyInPandas(_scores(parts), SCORED), "text-scores")
    distinct = scored.agg(F.sum("distinct")).first()[0] or 0
    room = F.log10(F.lit(float(tokens + distinct + 1)))
    return scored.select("doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("base_sum") - F.col("n_tokens") * room).alias("base_score"), "score", "bits_per_byte")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return (score_texts(table(spark, folder, "documents"), ~held_out)
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score", "bits_per_byte"))
