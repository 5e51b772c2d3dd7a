"""All stages of the corpus pipeline, one after another, on made-up documents with odd rows."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.test_models import made_up_texts

# An odd number of words, so that no bit is set in just half of the shingles.
NEAR = "the old harbour lies quiet under a pale moon while two boats wait for the tide to turn again " * 12


def test_stages_keep_columns_and_drop_what_they_should(spark, scratch):
    documents, labels = made_up_texts(spark)
    more = [(2000, NEAR), (2001, NEAR.replace("the", "The")), (2002, NEAR), (2003, NEAR + "end"), (None, None), (None, None)]
    documents = documents.unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    # Columns that bear the names of columns that the stages work with.
    documents = documents.select("*", *(F.lit("x").alias(name) for name in ("lang", "label", "kept", "score", "digest", "features")))
    folder = f"{scratch}/pipeline-tables"
    documents.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
        if name != "packing":
            assert docs.columns == documents.columns
            left.append({row.doc_id for row in docs.select("doc_id").collect()})
    assert left == sorted(left, key=len, reverse=True)
    marks = {row.doc_id: row for row in labels.collect() if row.quality is not None}
    good = {key for key, row in marks.items() if row.quality}
    clean = {key for key in good if not marks[key].toxic}
    assert len(good & left[0]) > 0.95 * len(good) and len(left[0] & (marks.keys() - good)) < 0.05 * len(marks)
    assert len(clean & left[1]) > 0.9 * len(clean) and len(left[1] & (good - clean)) < 0.1 * len(good - clean)
    alike = {2000, 2001, 2002, 2003}
    assert alike <= left[1] and alike & left[2] == {2002, 2003} and alike & left[3] == {2002}
    assert {row.doc_id for row in docs.select("doc_id").collect()} == left[3]


def test_pipeline_over_an_empty_table(spark, scratch):
    folder = os.path.join(scratch, "pipeline-empty")
    documents, labels = made_up_texts(spark, 5)
    documents.limit(0).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
