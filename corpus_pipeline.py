"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, documents, data folder) and returns a table, which is
stored before the next stage reads it.  All but the last keep the documents'
columns:

1. documents that aren't mostly in one known language go;
2. lines that repeat an earlier line go;
3. of each group of near-duplicates, one document stays;
4. sources are mixed to their target weights, so documents repeat or go;
5. texts are encoded.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.common import read_documents
from panelcast.llm.language import with_language
from panelcast.llm.lines import without_repeated_lines
from panelcast.llm.mixing import mix_documents
from panelcast.llm.pieces import MODEL_FILE, encode_texts, read_pieces
from panelcast.llm.simhash import first_of_each_group
from panelcast.session import shared_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return with_language(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return first_of_each_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode_texts(docs, read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each run stores its tables in a folder of its own."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
