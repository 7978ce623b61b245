"""From raw documents to packed training sequences, in five stages.

Language identification, exact and near deduplication, benchmark
decontamination, packing.  Each stage takes the documents that the one before
it kept and returns those it keeps with all their columns; the last returns the
pieces of the packed sequences.  ``run`` writes every stage's result to the
shared folder, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import decontaminate, exact_dedup, language, near_dedup, packing
from ridecast.llm.common import stored
from ridecast.llm.queries import PACKING_END_ID, TOKEN_LIMIT, WORD_TOKENIZER, tokenizer_path
from ridecast.plans.storage import table


def _row_key() -> Column:
    """Names a document by its id and text, so that one without an id is judged by its own text."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their key, in a column whose name they do not use yet."""
    name = "row_key"
    while name in (column.lower() for column in docs.columns):
        name = f"_{name}"
    return docs.withColumn(name, _row_key()), name


def _judged(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of the documents with results that have ``_row_key`` as their id."""
    keyed, key = _keyed(docs)
    return keyed.join(found.select(F.col("doc_id").alias(key)).distinct(), key, how).select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without a letter."""
    # Without any label, all texts count as one language without a name.
    prototypes = language.learn_prototypes(docs) or {"": np.zeros(language.DIMENSIONS)}
    keyed, key = _keyed(docs)
    found = language.identify_languages(keyed, prototypes, id_col=key)
    return _judged(docs, found.where(F.col("lang_pred") != language.UNKNOWN), "left_semi")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text keep the one with the greatest id."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id, and all documents without an id."""
    dropped = near_dedup.find_near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    keyed, key = _keyed(docs)
    found = decontaminate.find_contamination(keyed, table(spark, sf_dir, "benchmark"), id_col=key)
    return _judged(docs, found, "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER), PACKING_END_ID, length=TOKEN_LIMIT)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
