"""Language identification: known words first, shorter and shorter n-grams for the rest.

A model holds the log frequency of words, and of character n-grams of one to
five letters, in each language. A known word adds its own log frequencies to a
text's totals. An unseen word is cut into n-grams of the longest length of
which any is known, and adds their mean. The language with the largest total
wins; its score is the posterior probability.

A null text or one without letters is ``und`` with score 0, and so is every
text when no document with a language was given to learn from. Number signs such
as ½ are no letters. Equal totals go to the alphabetically first language. Very
long texts are read whole, and repeated rows each get their own, equal result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.llm.text import drop_columns_named, hash_share, is_held_out, per_text
from hotgrid.sources import load_table

#: Documents of each language learned from, at most about so many, each with its whole text.
MAX_TRAINING_DOCS = 4_000
#: Most frequent words, and n-grams of each length, that a model keeps: of all languages together, and of each besides.
#: Items as frequent as one that is too many stay out.
MAX_ITEMS = 50_000
MAX_OWN_ITEMS = 1_000
LONGEST = 5
UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = regex.compile(r"\p{L}+")


def _count_words(text: str) -> Counter:
    words = Counter(_WORD.findall(text.lower()))
    for word in [w for w in words if not w.isalpha()]:
        n = words.pop(word)
        for part in _LETTERS.findall(word):
            words[part] += n
    return words


def _grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: For words, then n-grams from the longest to single letters: the row of each item in ``logs``.
    places: list[dict[str, int]]
    #: Log frequency of every item in every language.
    logs: np.ndarray

    def rows(self, word: str) -> list[int]:
        """The row of a known word, or those of its longest known n-grams."""
        found = self.places[0].get(word)
        if found is not None:
            return [found]
        for n, known in zip(range(LONGEST, 0, -1), self.places[1:], strict=True):
            rows = [i for g in _grams(word, n) if (i := known.get(g)) is not None]
            if rows:
                return rows
        return []

    def predict(self, text: bytes) -> dict[str, str | float]:
        words = _count_words(text.decode("utf-8", "replace"))
        if not words or not self.languages:
            return {"lang_pred": UNKNOWN, "score": 0.0}
        rows, weights = [], []
        for word, n in words.items():
            own = self.rows(word)
            rows += own
            weights += [n / len(own)] * len(own) if own else []
        total = np.array(weights) @ self.logs[np.array(rows, np.intp)]
        best = int(total.argmax())
        return {"lang_pred": self.languages[best], "score": float(1 / np.exp(total - total[best]).sum())}


def _frequent(items: DataFrame, by: list[str], most: int, name: str) -> DataFrame:
    """Per group, the smallest ``n`` with which at most ``most`` items are as frequent. Only the distinct ``n`` are sorted."""
    falling = Window.partitionBy(*by).orderBy(F.desc("n"))
    steps = items.groupBy(*by, "n").agg(F.count("item").alias("items")).withColumn("items", F.sum("items").over(falling))
    return steps.where(F.col("items") <= most).groupBy(*by).agg(F.min("n").alias(name))


def train_languages(docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS) -> LanguageModel:
    """Fit on ``doc_id, text, lang`` of documents outside the held-out fold, sampled language by language."""
    docs = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out("doc_id"))
    shares = docs.groupBy("lang").agg((max_training_docs / F.count("lang")).alias("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True):
                words[lang].update(_count_words(text))
            for lang, counts in words.items():
                for size in range(LONGEST + 1):
                    items = counts
                    if size:
                        items = Counter()
                        for w, n in counts.items():
                            for g in _grams(w, size):
                                items[g] += n
                    yield pa.RecordBatch.from_pydict({
                        "size": pa.array([size] * len(items), pa.int32()), "lang": [lang] * len(items),
                        "item": list(items), "n": list(items.values())})

    counts = (
        docs.join(F.broadcast(shares), "lang").where(hash_share("doc_id", F.col("share"))).select("lang", "text")
        .mapInArrow(count, "size int, lang string, item string, n long")
        .groupBy("size", "item", "lang").agg(F.sum("n").alias("n")).checkpoint()
    )
    totals = counts.groupBy("size", "item").agg(F.sum("n").alias("n"))
    common = totals.join(F.broadcast(_frequent(totals, ["size"], MAX_ITEMS, "least")), "size").where("n >= least")
    own = counts.join(F.broadcast(_frequent(counts, ["size", "lang"], MAX_OWN_ITEMS, "least")), ["size", "lang"]).where("n >= least")
    chosen = common.select("size", "item").union(own.select("size", "item")).distinct()
    # As columns, since a row object for each count would take ten times the memory.
    kept = counts.join(chosen, ["size", "item"]).orderBy("size", "item").toArrow()

    languages = sorted(kept["lang"].unique().to_pylist())
    row, n_rows = np.empty(len(kept), np.int64), 0
    places: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for k, (size, item) in enumerate(zip(kept["size"].to_numpy(), kept["item"], strict=True)):
        known = places[0 if size == 0 else LONGEST + 1 - size]
        row[k] = known.setdefault(item.as_py(), n_rows)
        n_rows += row[k] == n_rows
    counts_by = np.zeros((n_rows, len(languages)))
    counts_by[row, np.searchsorted(languages, kept["lang"].to_numpy().astype(str))] = kept["n"].to_numpy()
    for known in places:  # frequencies among items of the same size; an unseen item is as rare in every language
        own = list(known.values())
        total = np.maximum(counts_by[own].sum(0), 1)
        counts_by[own] = np.log(counts_by[own] / total + 0.5 / total.max(initial=1))
    return LanguageModel(languages, places, counts_by)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predictor():
        return shared.value.predict

    docs = drop_columns_named(docs, ["lang_pred", "score"])
    found = per_text("text", predictor, "lang_pred string, score double").alias("_found")
    return docs.select("*", found).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = load_table(spark, tables_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), train_languages(docs.select("doc_id", "text", "lang")))
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
