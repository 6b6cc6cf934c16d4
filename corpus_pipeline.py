"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on everything the stage
before it kept. Between stages the documents are written as Parquet, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.languages import UNKNOWN, identify_languages, train_languages
from hotgrid.llm.packing import pack_documents
from hotgrid.llm.quality import score_quality, train_quality
from hotgrid.llm.secrets import redact_secrets, train_network
from hotgrid.llm.simhash import drop_near_duplicates
from hotgrid.llm.text import tokenizer_file
from hotgrid.llm.token_counts import VOCABULARY
from hotgrid.plans.inputs import output_dir
from hotgrid.sources import load_table

#: Documents whose language is less certain than this are dropped.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train_quality(docs, load_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language. With nothing to learn from, all stay."""
    model = train_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return redact_secrets(docs, train_network(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 1,024 tokens, one row per piece."""
    return pack_documents(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    folder = f"{output_dir(spark, 'corpus-pipeline')}/{uuid.uuid4().hex}"
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
