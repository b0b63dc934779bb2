"""SimHash near-duplicates by a grid over segment bit counts.

A document's fingerprint has a bit set where most of its shingles' hashes have
it, so similar texts differ in few bits.  To find all fingerprints within a
distance, each is mapped to the bit counts of its two-bit segments.  The
Manhattan distance of two such vectors is never above the number of differing
bits.  With ``max_bits`` = 4, the vector is cut into seven parts: a Manhattan
distance of 4 leaves at least three parts equal, so fingerprints that link share
a cell of the grid of those three.  Each fingerprint has 35 such cells, and random
ones meet in few: about 5 of 100,000 pairs.  Within cells, total bit counts that are
too far apart are skipped, and the rest is compared bit by bit.

Equal fingerprints are one from the start, and a cell returns links that join
its groups rather than all pairs.  Large cells are dealt as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import LOWER, materialize, one_row_per_id, read_documents, salted_join, utf8

SEED = 42
#: Parts of the bit counts that a cell holds.
SHARED = 3


def fingerprint(raw: bytes, shingle: int) -> int:
    """64 bits, as a signed number; 0 for a text without words."""
    words = raw.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    last = max(0, len(words) - shingle)
    starts = np.concatenate([[0], ends[:last]]).tolist()
    stops = (ends[len(words) - last - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 200):  # counts in a byte each
        part = hashes[at : at + 200].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def simhashes(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(utf8(t), shingle) for t in batch[1].to_pylist()]
            yield pa.record_batch([batch[0], pa.array(found, pa.int64())], names=["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), text_col)
    return rows.mapInArrow(scan, f"id {docs.schema[id_col].dataType.simpleString()}, fp long")


def grid_cells(fp: Column, max_bits: int) -> list[Column]:
    """(grid, counts): the bit counts of two-bit segments, two bits a count, in any
    ``SHARED`` of the parts.  Fingerprints within ``max_bits`` have an equal cell."""
    low = F.lit(0x5555555555555555)
    one, other = fp.bitwiseAND(low), F.shiftrightunsigned(fp, 1).bitwiseAND(low)
    counts = F.shiftleft(one.bitwiseAND(other), 1).bitwiseOR(one.bitwiseXOR(other))  # a pair of bits holds its own count
    parts = max_bits + SHARED
    bounds = [2 * round(32 * i / parts) for i in range(parts + 1)]
    cells = []
    for i, chosen in enumerate(combinations(range(parts), SHARED)):
        mask = sum((1 << bounds[p + 1]) - (1 << bounds[p]) for p in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(signed).cast("long")).alias("counts")))
    return cells


def joining_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is within ``max_bits``, one less than the members of each group.

    Both sides are sorted by total bit count, so each value meets only a range of
    the other side.
    """
    values = np.unique(np.concatenate([left, right]))
    root = np.arange(len(values))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    order = np.argsort(np.bitwise_count(right.view(np.uint64)), kind="stable")
    right = right[order]
    total = np.bitwise_count(right.view(np.uint64)).astype(np.int64)
    place, links = np.searchsorted(values, right), []
    for value in left:
        own = int(np.bitwise_count(np.array([value]).view(np.uint64))[0])
        a, b = np.searchsorted(total, [own - max_bits, own + max_bits + 1])
        near = place[a:b][np.bitwise_count((right[a:b] ^ value).view(np.uint64)) <= max_bits]
        x = find(int(np.searchsorted(values, value)))
        for y in near[root[near] != x].tolist():
            if (y := find(y)) != x:
                links.append((int(values[x]), int(values[y])))
                root[y] = x
    return links


def linked_fingerprints(fps: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect the same groups as all pairs
    within ``max_bits`` would.  No task holds more than two blocks of a cell."""
    grids = grid_cells(F.col("fp"), max_bits)
    cells = fps.select("fp", F.explode(F.array(*grids)).alias("c")).select("fp", "c.*")
    sizes = cells.groupBy("grid", "counts").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    cells = cells.join(sizes.where("blocks > 1"), ["grid", "counts"], "left").na.fill(1, ["blocks"])
    own = F.pmod(F.xxhash64("fp"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(own, j).alias("i"), F.greatest(own, j).alias("j")))
    dealt = cells.select("fp", "grid", "counts", own.alias("own"), F.explode(pairs).alias("p")).select("fp", "grid", "counts", "own", "p.*")

    # A bucket holds many small cells, since calling Python for each would cost more than comparing.
    buckets = max(1, fps.count() * len(grids) // (32 * block))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("grid", "counts", "i", "j"), F.lit(buckets)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["grid", "counts", "i", "j"]].to_numpy()
        order = np.lexsort(keys.T)
        starts = np.flatnonzero(np.r_[True, (keys[order][1:] != keys[order][:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(order)]
        fp, first, second = rows.fp.to_numpy(), (rows.own == rows.i).to_numpy(), (rows.own == rows.j).to_numpy()
        links = []
        for at in np.flatnonzero(ends - starts > 1):
            cell = order[starts[at] : ends[at]]
            links += joining_links(fp[cell][first[cell]], fp[cell][second[cell]], max_bits)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("bucket").applyInPandas(compare, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node it is connected to.

    Each round links nodes to the smallest neighbour: first the larger neighbours,
    then the node itself and its smaller ones.  Links become stars in about as many
    rounds as the logarithm of the longest path.  Links are summed by node, so no
    task gathers a node's neighbours.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        near = larger.join(least, "u")
        smaller = near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        before = now


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(id, fp, component): every document with the smallest id reachable over near fingerprints.

    Texts are compared by their words with A-Z in lower case.  Null, empty and
    blank texts have fingerprint 0 and are linked like any other.  Documents with
    equal ids are one.  Other columns are ignored.
    """
    hashed = materialize(simhashes(docs, id_col, text_col, shingle))
    fps = materialize(hashed.groupBy("fp").agg(F.min("id").alias("first")))
    roots = materialize(connected(linked_fingerprints(fps.select("fp"), max_bits)))
    grouped = fps.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    component = grouped.groupBy("root").agg(F.min("first").alias("component"))
    by_fp = grouped.join(component, "root").select("fp", "component")
    return salted_join(hashed, by_fp, ["fp"], "id").select(F.col("id").alias(id_col), "fp", "component")


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id, once."""
    docs = one_row_per_id(docs, id_col)
    groups = near_duplicates(docs, id_col, text_col, **options)
    kept = groups.where(F.col(id_col) == F.col("component")).select(F.col(id_col).alias("kept_id_")).distinct()
    return docs.join(kept, docs[id_col] == F.col("kept_id_"), "left_semi")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by near fingerprints."""
    found = near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))
