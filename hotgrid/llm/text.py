"""Shared helpers: per-text Python functions as Spark columns, and the held-out fold."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

#: Documents whose CRC-32 of the id leaves this remainder modulo 4 are never learned from.
HELD_OUT_FOLD = 2


def fold(doc_id: str) -> Column:
    """0 to 3 by the CRC-32 of the id written as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4, F.lit(0)).cast("int")


def is_held_out(doc_id: str) -> Column:
    return fold(doc_id) == HELD_OUT_FOLD


def hash_share(doc_id: str, share: float | Column) -> Column:
    """True for about ``share`` of all ids, the same ones in every table and run."""
    return F.xxhash64(F.col(doc_id), F.lit("sample")).cast("double") / 2.0**64 + 0.5 <= share


def per_text(text: str, make: Callable[[], Callable[[bytes], Any]], ddl: str) -> Column:
    """Apply ``make()`` to the UTF-8 bytes of every text (null: empty).

    ``make`` runs once per task, so it is the place to load a model. The column
    counts as non-deterministic, which keeps the optimizer from evaluating it
    once more for every filter above it.
    """
    arrow_type = to_arrow_type(_parse_datatype_string(ddl))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            yield pa.array([work(t.as_py() or b"") for t in batch], arrow_type)

    return F.arrow_udf(run, ddl).asNondeterministic()(F.col(text).cast("binary"))


def drop_columns_named(docs: DataFrame, names: list[str]) -> DataFrame:
    """Drop input columns that an operator is about to append under the same names."""
    taken = {n.lower() for n in names}
    return docs.drop(*[c for c in docs.columns if c.lower() in taken])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file below ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
