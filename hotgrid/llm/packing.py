"""Packing of documents into training sequences, each filled with lexically similar texts.

Whole windows of a long document are sequences of their own. What is left of
every document is packed with its neighbours: the texts are sorted by MinHash
and split into shards of bounded size, and each shard holds a BM25 inverted
index over token ids, weighted by their document frequencies in the whole texts
of the corpus. The first unused text of a shard seeds a window; the index returns the
unused texts nearest to it, which fill the window in turn. The last one is cut
where the window is full and its rest stays available, so only the last window
of a shard can have padding.

A null text counts as empty and holds just the end token. Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.text import tokenizer_file
from hotgrid.llm.token_counts import VOCABULARY, ByteEncoder
from hotgrid.sources import load_table

WINDOW = 1024
END_TOKEN = 0
#: Tokens of document remainders that a shard holds on average.
SHARD_TOKENS = 1 << 20
#: A term in more than this share of a shard's texts has a full row of weights instead of postings.
COMMON = 1 / 8
K1, B = 1.2, 0.75

_PIECE = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class ShardIndex:
    """BM25 postings over the token ids of a shard's texts."""

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray) -> None:
        lengths = np.array([len(t) for t in texts])
        pairs = np.repeat(np.arange(len(texts)), lengths) * len(idf) + np.concatenate(texts)
        pairs, tf = np.unique(pairs, return_counts=True)
        doc, term = np.divmod(pairs, len(idf))
        saturation = K1 * (1 - B + B * lengths[doc] / lengths.mean())
        weight = idf[term] * tf * (K1 + 1) / (tf + saturation)
        self.n, self.term = len(texts), term
        self.of_doc = np.searchsorted(doc, np.arange(len(texts) + 1))
        counts = np.bincount(term, minlength=len(idf))
        common = np.flatnonzero(counts > COMMON * len(texts))
        self.row = np.full(len(idf), -1)
        self.row[common] = np.arange(len(common))
        full = self.row[term] >= 0
        self.rows = np.zeros((len(common), len(texts)), np.float32)
        self.rows[self.row[term[full]], doc[full]] = weight[full]
        by_term = np.flatnonzero(~full)[np.argsort(term[~full], kind="stable")]
        self.docs, self.weights = doc[by_term], weight[by_term]
        self.counts = np.where(self.row < 0, counts, 0)
        self.ends = np.cumsum(self.counts)

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every text of the shard for all terms of the seed."""
        terms = self.term[self.of_doc[seed] : self.of_doc[seed + 1]]
        counts = self.counts[terms]
        postings = np.repeat(self.ends[terms] - np.cumsum(counts), counts) + np.arange(counts.sum())
        rows = self.row[terms]
        return np.bincount(self.docs[postings], self.weights[postings], self.n) + self.rows[rows[rows >= 0]].sum(0)


def pack_shard(texts: list[np.ndarray], idf: np.ndarray, window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Windows over all of ``texts``, none of them empty: lists of (text, start, length)."""
    index = ShardIndex(texts, idf)
    left = np.array([len(t) for t in texts])
    size, following = left.copy(), 0
    for seed in range(len(texts)):
        if not left[seed]:
            continue
        pieces, room, near, scores = [], window, seed, None
        while True:
            take = min(room, int(left[near]))
            pieces.append((near, int(size[near] - left[near]), take))
            left[near] -= take
            room -= take
            if not room:
                break
            if scores is None:
                scores = index.scores(seed)
                scores[left == 0] = 0
            scores[near] = 0
            near = int(scores.argmax())
            if scores[near] <= 0:  # no text shares a term: take the next one in order
                while following < len(texts) and not left[following]:
                    following += 1
                if following == len(texts):
                    break
                near = following
        yield pieces


def _piece_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _piece_schema(doc_id: pa.DataType) -> pa.Schema:
    longs = {c: pa.int64() for c in ("start", "length", "doc_tokens", "sequence_id", "offset")}
    names = ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    return pa.schema([(c, {"doc_id": doc_id, "ids": pa.binary(), **longs}[c]) for c in names])


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id, text``) into sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian 32-bit integers), doc_tokens (with the end token),
    sequence_id and offset in the sequence.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    n_vocab = ByteEncoder(vocabulary).n_vocab
    dtype = np.dtype("<u2" if n_vocab <= 1 << 16 else "<u4")
    order = np.random.default_rng(5).permuted(np.tile(np.arange(n_vocab), (3, 1)), axis=1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = ByteEncoder(vocabulary).encode
        for b in batches:
            tokens, keys = [], []
            for text in b["text"]:
                ids = np.array([*encode_text(text.as_py() or b""), END_TOKEN], dtype)
                rest = ids[len(ids) // window * window :]
                tokens.append(ids.tobytes())
                keys.append([int(x) for x in order[:, rest].min(1)] if len(rest) else None)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(tokens, pa.binary()), pa.array(keys, pa.list_(pa.int32()))],
                ["doc_id", "tokens", "near"])

    encoded = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        encode, f"doc_id {id_type}, tokens binary, near array<int>").checkpoint()
    n_tokens = (F.length("tokens") / dtype.itemsize).cast("long")
    whole = n_tokens - n_tokens % window

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for b in batches:
            schema = _piece_schema(b.schema.field("doc_id").type)
            rows = []
            for doc, tokens, n in zip(b["doc_id"].to_pylist(), b["tokens"].to_pylist(), b["n"].to_pylist(), strict=True):
                ids = np.frombuffer(tokens, dtype).astype("<u4")
                for start in range(0, len(ids), window):
                    rows.append((doc, start, window, ids[start : start + window].tobytes(), n, 2 * number, 0))
                    number += 1
            if rows:
                yield _piece_batch(rows, schema)

    long = encoded.where(whole > 0).select(
        "doc_id", F.substring("tokens", F.lit(1), (whole * dtype.itemsize).cast("int")).alias("tokens"), n_tokens.alias("n"))
    windows = long.mapInArrow(cut, _PIECE.format(id_type))

    rests = encoded.where(n_tokens > whole).select(
        "doc_id", F.substring("tokens", (whole * dtype.itemsize + 1).cast("int"), F.lit(1 << 30)).alias("tokens"),
        whole.alias("start"), n_tokens.alias("n"), "near", F.monotonically_increasing_id().alias("row"))

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_vocab, np.int64)
        for b in batches:
            for tokens in b["tokens"]:
                n[np.unique(np.frombuffer(tokens.as_py(), dtype))] += 1
        term = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(n[term])], ["term", "n"])

    frequency = np.zeros(n_vocab)
    for r in encoded.select("tokens").mapInArrow(count_documents, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[r["term"]] = r["n"]
    one = encoded.agg(F.count("*").alias("docs"), F.coalesce(F.sum(n_tokens - whole), F.lit(0)).alias("tokens")).first()
    idf = np.log1p((one["docs"] - frequency + 0.5) / (frequency + 0.5))
    idf[END_TOKEN] = 0  # every text has it

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if shard is None or not shard.num_rows:
            return
        number = TaskContext.get().partitionId() << 33
        texts = [np.frombuffer(t.as_py(), dtype) for t in shard["tokens"]]
        doc, before, n = (shard[c].to_pylist() for c in ("doc_id", "start", "n"))
        rows = []
        for pieces in pack_shard(texts, idf, window):
            offset = 0
            for i, start, length in pieces:
                ids = texts[i][start : start + length].astype("<u4").tobytes()
                rows.append((doc[i], before[i] + start, length, ids, n[i], 2 * number + 1, offset))
                offset += length
            number += 1
        yield _piece_batch(rows, _piece_schema(shard.schema.field("doc_id").type))

    shards = max(1, round(one["tokens"] / SHARD_TOKENS))
    sort = ["near", "doc_id", "row"]
    packed = rests.repartitionByRange(shards, *sort).sortWithinPartitions(*sort).mapInArrow(pack, _PIECE.format(id_type))
    return windows.unionByName(packed)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, one row per piece.

    doc_id, start, length, ids_crc32 (over little-endian 32-bit ids), doc_tokens, sequence_id, offset.
    """
    pieces = pack_documents(load_table(spark, tables_dir, "documents"), tokenizer_file(VOCABULARY, tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
