"""Helpers shared by the corpus operators.

A *word* is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  ``bytes.split()`` cuts UTF-8
text at exactly these characters, so tasks in Python use it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import ensure_checkpoint_dir

#: Characters between words, as a regular expression.
GAP = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Byte table that lower-cases A-Z only.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes; null gives none, and lone surrogates don't fail."""
    return (text or "").encode("utf-8", "surrogatepass")


def materialize(df: DataFrame) -> DataFrame:
    """Store a small intermediate table in the shared folder, so that lost
    executors cost no recomputation and later steps read it instead of the texts."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def one_row_per_id(docs: DataFrame, id_col: str) -> DataFrame:
    """The table without repeated rows; rows that share an id are taken as equal.

    Only ids are counted.  Texts are shuffled for those ids alone that do repeat.
    """
    repeated = materialize(docs.groupBy(id_col).agg(F.count("*").alias("n")).where("n > 1").select(id_col))
    if repeated.isEmpty():
        return docs
    return docs.join(repeated, id_col, "left_anti").select(*docs.columns).unionByName(docs.join(repeated, id_col, "left_semi").dropDuplicates([id_col]).select(*docs.columns))


def in_bucket(key: Column, modulus: int, remainder: int) -> Column:
    """Whether crc32 of the key as text leaves this remainder: a split that reruns repeat."""
    return F.crc32(key.cast("string").cast("binary")) % modulus == remainder


def salted_join(rows: DataFrame, facts: DataFrame, keys: list[str], row_id: str, salts: int = 8) -> DataFrame:
    """Left join of many rows to one fact row per key, for keys that may hold a
    third of all rows: those are dealt to ``salts`` tasks by ``row_id``."""
    dealt = rows.withColumn("salt_", F.pmod(F.xxhash64(row_id), F.lit(salts)).cast("int"))
    copies = facts.withColumn("salt_", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, "salt_"], "left").drop("salt_")


def count_words(docs: DataFrame, text_col: str, group_col: str | None = None, table: bytes = LOWER) -> DataFrame:
    """(grp, word, n): how often each word occurs.

    Words are counted in each task first; a task holds 300,000 different ones
    at most before it passes its sums on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, Counter] = {}

        def sent() -> Iterator[pa.RecordBatch]:
            for group, words in sums.items():
                if words:
                    yield pa.record_batch(
                        [
                            pa.array([group] * len(words), pa.string()),
                            pa.array(list(words), pa.binary()),
                            pa.array(list(words.values()), pa.int64()),
                        ],
                        names=["grp", "word", "n"],
                    )
            sums.clear()

        for batch in batches:
            for text, group in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                words = utf8(text).translate(table).split()
                sums.setdefault(group, Counter()).update(words)
                if sum(map(len, sums.values())) > 300_000:
                    yield from sent()
        yield from sent()

    group = F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")
    counted = docs.select(F.col(text_col), group.alias("g")).mapInArrow(count, "grp string, word binary, n long")
    return counted.groupBy("grp", "word").agg(F.sum("n").alias("n"))
