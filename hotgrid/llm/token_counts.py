"""Token totals, quantiles and truncation losses for every context limit, from one histogram.

Documents are aggregated by their encoded length. The histogram is exact and
has one row per distinct length, so it is bounded by the longest document and
not by the number of documents. Running sums from its long end then answer,
for any context limit, how many documents exceed it and how many tokens remain
when all are cut there.

A null text counts as empty: length 0.
"""

from __future__ import annotations

import base64
import re

import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.text import per_text, tokenizer_file
from hotgrid.sources import load_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Contractions, words, numbers and other marks, each with a leading space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
#: Of several white spaces before a word, the last one belongs to the word.
SPLIT_RUNS = SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_RUN = re.compile(r"\s\s")


class ByteEncoder:
    """Byte-level BPE from a file of ranks; it has no special tokens.

    Only texts with runs of white space need the pattern that looks ahead, and
    splitting without it takes half the time.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain, self.runs = (
            tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
            for name, split in (("plain", SPLIT), ("runs", SPLIT_RUNS)))
        self.n_vocab = self.plain.n_vocab

    def encode(self, text: bytes) -> list[int]:
        words = text.decode("utf-8", "replace")
        return (self.runs if _RUN.search(words) else self.plain).encode_ordinary(words)


def length_histogram(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(n_tokens, n_docs): how many texts encode to each length."""

    def counter():
        encode = ByteEncoder(vocabulary).encode
        return lambda text: len(encode(text))

    return docs.select(per_text("text", counter, "long").alias("n_tokens")).groupBy("n_tokens").agg(
        F.count("n_tokens").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per distinct length, taken as a context limit.

    ``docs_over``: documents longer than the limit; ``tokens_over``: their
    tokens; ``tokens_kept``: all tokens left when every document is cut at the
    limit; ``share_within``: documents that fit, so the q-quantile is the
    smallest limit whose share reaches q.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        F.col("n_tokens").alias("token_limit"), "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_over"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_over"),
        F.sum("n_docs").over(up_to).alias("docs_within"),
        F.sum(tokens).over(up_to).alias("tokens_within"))
    return sums.select(
        "token_limit", "n_docs", "docs_over", "tokens_over",
        (F.col("tokens_within") + F.col("docs_over") * F.col("token_limit")).alias("tokens_kept"),
        (F.col("docs_within") / (F.col("docs_within") + F.col("docs_over"))).alias("share_within"))


def truncated_total(limits: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut at any ``limit``, also between two lengths of the histogram."""
    row = limits.where(F.col("token_limit") >= limit).orderBy("token_limit").first()
    if row is None:
        last = limits.orderBy(F.desc("token_limit")).first()
        return last["tokens_kept"] if last else 0
    return row["tokens_kept"] - (row["token_limit"] - limit) * (row["docs_over"] + row["n_docs"])


def length_quantile(limits: DataFrame, q: float) -> int | None:
    """Smallest length that at least a share ``q`` of the documents do not exceed; null for no documents."""
    row = limits.where(F.col("share_within") >= q).orderBy("token_limit").first()
    return row["token_limit"] if row else None


def document_token_limits(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """What every context limit keeps of all documents; columns as in ``context_limits``."""
    docs = load_table(spark, tables_dir, "documents")
    return context_limits(length_histogram(docs, tokenizer_file(VOCABULARY, tokenizer_dir)))
