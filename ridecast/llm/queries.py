"""The text operators with production settings over a folder of tables.

Each function takes a session and the folder that holds ``documents.parquet``
and its sibling tables, runs one operator over all rows, and returns one result
row per document, page or piece.  Tokenizer files are found through the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import (
    decontaminate,
    exact_dedup,
    html_text,
    language,
    near_dedup,
    packing,
    phrases,
    quality,
    token_counts,
    token_files,
    url_rules,
    warc,
)
from ridecast.plans.storage import table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FILE_END_ID = 1
PACKING_END_ID = 2
TOKEN_LIMIT = 4096
GOOD_QUALITY = 0.3
URL_RULES = (
    ("com/", url_rules.ALLOW),
    ("example.com/en/", url_rules.BLOCK),
    ("www.example.com/en/", url_rules.ALLOW),
    ("net/es/", url_rules.BLOCK),
    ("net/fr/", url_rules.BLOCK),
)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _length(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: start, length and checksum of each."""
    files = token_files.write_token_files(
        table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER), FILE_END_ID
    )
    return token_files.read_token_files(files).select(
        "doc_id", "start", _length("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens: one row per piece with its place and checksum."""
    pieces = packing.pack_documents(
        table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER), PACKING_END_ID, length=TOKEN_LIMIT
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose four-word shingle sets overlap by 80 percent or more."""
    return near_dedup.find_near_duplicates(table(spark, tables_dir, "documents"), words_each=4)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them; the rest are held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = language.fold("doc_id", 3) == 1
    prototypes = language.learn_prototypes(docs.where(~held_out))
    found = language.identify_languages(docs, prototypes)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_main_text(table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths; the rest are held out."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = language.fold("doc_id", 5) == 0
    forest = quality.learn_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, forest).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read them back: one row per record."""
    archives = warc.write_warc(table(spark, tables_dir, "pages"))
    return warc.read_warc(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    return exact_dedup.deduplicate_exact(table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, and which are over the limit."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path(PIECE_MODEL), TOKEN_LIMIT)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "chars_in_budget"
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, with the item and the best match."""
    return decontaminate.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's address allowed or blocked, by the listed rules or by those mined from them."""
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most for how often they occur."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))
