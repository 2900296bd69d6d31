"""Each pipeline stage keeps the documents' own columns, also those that operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("shard", "time", "place", "target", "score", "grade", "toxic", "size", "id", "key")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_other_columns_stay_as_they_are(spark, small_dir, name, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})
    found = stage(spark, docs, small_dir)
    assert found.columns == docs.columns + ["shard_"] * (name == "mix")
    rows = found.collect()
    assert 50 < len(rows) and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in CLASHING)
