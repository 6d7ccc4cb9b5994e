"""The corpus pipeline on a delivered table: what each stage keeps, and that it loses no tokens."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.columns == docs.columns and after.schema == docs.schema
        docs = corpus_pipeline.stored(after, "pipeline-test")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    story, other = "one two three four five six seven", "a text that nobody else has written so far"
    rows = [(1, story), (1, story), (2, story), (2, other), (3, None), (None, story)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, story), (2, other), (3, None), (None, story)]))


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    rows = [(k, f"text {k % 5} of a few that are written more than once") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2, 3, 4]
        assert "hashpartitioning" not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
