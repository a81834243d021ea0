"""One run of all steps over the smallest extract."""

import corpus_pipeline


def test_every_step_filters_and_packs(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    kept = pieces.select("doc_id").distinct()
    assert 0 < kept.count() < docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").isEmpty()
