"""Secret scans: credentials in texts, told apart by how widely they are copied.

Every candidate is looked up in the whole corpus: a string that many owners or
many repositories have is an example out of some manual, while one that few have
and that looks random is likely to open something.  Only hashes of candidates leave the
tasks that read the texts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import materialize, read_documents, salted_join, utf8

#: Kinds in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
#: Greedy runs without a way to match inside a run that is too short, so the least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that are long and mixed enough to be keys, whatever stands before them.
KEYLIKE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?")
PLACEHOLDER = re.compile(r"example|sample|dummy|changeme|placeholder|your[_-]|xxxx|0123456789|123456789|abcdefgh", re.IGNORECASE)

FOUND = "array<struct<kind:string,start:int,end:int,hash:binary,random:boolean>>"


def bits_per_character(value: str) -> float:
    """Shannon entropy of a string's characters."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str, least_bits: float) -> bool:
    return not PLACEHOLDER.search(value) and bits_per_character(value) >= least_bits


def find_candidates(text: str, least_bits: float) -> list[tuple[str, int, int, bytes, bool]]:
    """(kind, start, end, hash of the credential, looks random) by start, then kind."""
    found = [("assign", *m.span(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for _, a, b, _ in found]
    for m in KEYLIKE.finditer(text):
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        if mixed and not any(a < m.end() and m.start() < b for a, b in taken):
            found.append(("key", *m.span(), m[0]))
    if "PRIVATE KEY" in text:
        found += [("private_key", *m.span(), m[0]) for m in PRIVATE_KEY.finditer(text)]
    order = {k: i for i, k in enumerate((*BASE_KINDS, "key", "private_key"))}
    found.sort(key=lambda x: (x[1], order[x[0]]))
    return [(k, a, b, hashlib.sha256(utf8(v)).digest()[:16], looks_random(v, least_bits)) for k, a, b, v in found]


def secret_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, least_bits: float) -> DataFrame:
    """(id, owner, content, found): one row per document, with a hash in place of its text."""
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("hash", pa.binary()), ("random", pa.bool_())])
    )
    names = [x for x in ("kind", "start", "end", "hash", "random")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, x, strict=True)) for x in find_candidates(t or "", least_bits)] for t in batch[3].to_pylist()]
            yield pa.record_batch([batch[0], batch[1], batch[2], pa.array(found, kind)], names=["id", "owner", "content", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"), F.xxhash64(text_col).alias("content"), text_col)
    return rows.mapInArrow(scan, f"id {docs.schema[id_col].dataType.simpleString()}, owner string, content long, found {FOUND}")


def ownership(candidates: DataFrame) -> DataFrame:
    """(hash, owners, repositories): in how many each credential occurs.

    Documents of one owner with the same text are copies of one repository.  Rows
    are summed by owner first, so a credential that a third of all documents copy
    reaches its task as one row per owner.  A null owner counts as one owner.
    """
    seen = candidates.select("owner", "content", F.explode(F.array_distinct("found.hash")).alias("hash")).distinct()
    by_owner = seen.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 20,
    least_bits: float = 3.0,
) -> DataFrame:
    """One row per document: its spans and how many look live or copied.

    A document is one repository of its owner.  A credential is live-looking if
    at most ``max_owners`` owners have it in at most ``max_repositories``
    repositories, it has ``least_bits`` bits of entropy a character and no
    placeholder words.  ``most_owners`` and ``most_repositories`` tell how widely
    the document's most copied credential is spread, 0 without any.  Spans of assignments, access keys and
    long hexadecimal strings are always reported; key-like strings and private
    keys only where they are live-looking.

    Spans are ``kind:start:end`` in code points, end exclusive, by start.  Null
    and empty texts have none.  Ids should be unique; documents with the same id
    share the spans that ownership adds.  Other columns are ignored.
    """
    candidates = materialize(secret_candidates(docs, id_col, text_col, owner_col, least_bits))
    each = candidates.where(F.size("found") > 0).select("id", F.posexplode("found").alias("at", "c")).select("id", "at", "c.*")
    judged = salted_join(each, ownership(candidates), ["hash"], "id")
    copied = (F.col("owners") > max_owners) | (F.col("repositories") > max_repositories)
    judged = judged.withColumn("copied", copied).withColumn("live", F.col("random") & ~F.col("copied"))
    per_doc = judged.groupBy("id").agg(
        F.count_if("live").alias("n_live"),
        F.count_if("copied").alias("n_copied"),
        F.max("owners").alias("most_owners"),
        F.max("repositories").alias("most_repositories"),
        F.collect_set(F.when(~F.col("live"), F.col("at"))).alias("weak"),
    )
    base = F.filter("found", lambda c: c["kind"].isin(*BASE_KINDS))
    kept = F.filter("found", lambda c, i: c["kind"].isin(*BASE_KINDS) | ~F.array_contains("weak", i))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda c: F.concat_ws(":", c["kind"], c["start"], c["end"])), ",")

    def count(kind):
        return F.size(F.filter("found", lambda c: c["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return candidates.join(per_doc, "id", "left").select(
        F.col("id").alias(id_col),
        *[count(k) for k in BASE_KINDS],
        listed(base).alias("base_spans"),
        F.when(F.size("found") > 0, listed(kept)).otherwise("").alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
        F.coalesce("most_owners", F.lit(0)).alias("most_owners"),
        F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the spans that need no corpus."""
    found = scan_secrets(read_documents(spark, data_dir))
    return found.withColumn("base_sha256", F.sha2(F.col("base_spans").cast("binary"), 256)).drop("base_spans")
