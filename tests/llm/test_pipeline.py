"""The pipeline from documents to token ids, on texts made up here."""

import os
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, rows):
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    return folder


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_nothing_to_keep(spark, rows):
    assert corpus_pipeline.run(spark, stored(spark, rows)).collect() == []
