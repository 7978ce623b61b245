from pyspark.sql import functions as F

import corpus_pipeline
from ridecast.llm.common import stored


def test_stages_keep_columns_and_only_drop_rows(spark, small, odd_documents):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small), name)
        assert kept.schema.names == docs.schema.names
        assert kept.exceptAll(docs).isEmpty()
        docs = kept
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.8 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_any_language_label_stay(spark, small, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, small).where("doc_id is not null")
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 4, 6, 7]


def test_documents_without_an_id_are_judged_by_their_text(spark, small):
    passage = spark.read.parquet(f"{small}/benchmark.parquet").first().text
    rows = [(None, "A clean text that has no id"), (None, "?! 12"), (None, passage), (1, "Another clean text, with an id")]
    docs = spark.createDataFrame([(*row, "en") for row in rows], "doc_id long, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, small), name)
    assert {(r.doc_id, r.text) for r in docs.collect()} == {rows[0], rows[3]}


def test_stages_take_clashing_columns_and_empty_tables(spark, small, odd_documents, no_documents):
    names = ("row_key", "_row", "rep", "shingle", "found_id", "length")
    extra = [F.lit(name).alias(name) for name in names]
    for docs in (odd_documents, no_documents):
        docs = docs.select("*", F.lit("en").alias("lang"), *extra)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stored(stage(spark, docs, small), name)
            assert kept.schema.names == docs.schema.names
            docs = kept
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
