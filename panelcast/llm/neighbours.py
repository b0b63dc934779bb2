"""Nearest neighbours by multi-index hashing.

Vectors are turned by learned rotations and kept as the signs of their components, so
near vectors have codes that differ in few bits.  Codes are cut into substrings, each
of which is indexed.  Two codes that differ in ``r`` bits agree in at least one of ``m``
substrings up to ``r // m`` bits, so looking up all values that close finds every code
within the radius.  What is found is ranked by the exact distance.

How far a code may be off is learned as well: from pairs of a sample, as the number of
bits that all but a small share of the pairs at a distance stay within.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.vectors import best, matrix, merged, query_parts, slices

PART_BITS = 16
#: Masks of up to two bits, by number of bits.
MASKS = [np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(PART_BITS), n)], np.uint16) for most in range(3)]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between rows of the same number, one pair a row."""
    return np.sqrt(np.square(a - b).sum(axis=1))


def all_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class BinaryCodes:
    """Rotations learned from a sample, and the radius that a distance calls for."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, bits: int, k: int, missed: float, seed: int = 11):
        self.ids, self.sample, self.k = ids, sample, k
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        random = np.random.default_rng(seed)
        _, _, axes = np.linalg.svd(centred.T @ centred)
        width = min(sample.shape[1], bits)
        turns = [self._rotation(centred @ axes[:width].T, random) for _ in range(-(-bits // width))]
        self.turn = np.hstack([axes[:width].T @ t for t in turns])[:, :bits]
        self._learn_radius(bits, missed, random)

    @staticmethod
    def _rotation(points: np.ndarray, random: np.random.Generator, rounds: int = 10) -> np.ndarray:
        """A rotation that brings points near the corners their signs stand for."""
        turn, _ = np.linalg.qr(random.standard_normal((points.shape[1],) * 2))
        for _ in range(rounds):
            u, _, v = np.linalg.svd(points.T @ np.sign(points @ turn))
            turn = u @ v
        return turn

    def _learn_radius(self, bits: int, missed: float, random: np.random.Generator) -> None:
        some = random.choice(len(self.sample), min(500, len(self.sample)), replace=False)
        far = all_distances(self.sample[some], self.sample)
        near = np.argsort(far, axis=1)[:, 1 : 5 * self.k]
        codes = self.codes(self.sample)
        bits_off = np.bitwise_count(codes[some][:, None] ^ codes[near]).sum(axis=2, dtype=int).ravel()
        far = np.take_along_axis(far, near, axis=1).ravel()
        order = np.argsort(far)
        groups = [g for g in np.array_split(order, 20) if len(g)]
        self.limits = np.array([far[g].max() for g in groups])
        self.radii = np.maximum.accumulate([int(np.quantile(bits_off[g], 1 - missed)) + 2 for g in groups] or [0])
        self.bits = bits

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors - np.pad(self.centre, (0, vectors.shape[1] - len(self.centre)))) @ np.pad(self.turn, ((0, vectors.shape[1] - len(self.turn)), (0, 0))) > 0
        return np.packbits(signs, axis=1, bitorder="little").view(np.uint16)

    def radius(self, distance: np.ndarray) -> np.ndarray:
        """Bits by which codes at this distance differ at most; all of them beyond what the sample shows."""
        at = np.searchsorted(self.limits, distance)
        return np.where(at < len(self.limits), np.r_[self.radii, self.bits][np.minimum(at, len(self.radii))], self.bits)

    def reach(self, ids: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """A distance within which the sample alone has ``k`` other rows."""
        reach = np.full(len(queries), np.inf)
        sample = np.pad(self.sample, ((0, 0), (0, queries.shape[1] - self.sample.shape[1])))
        for at in range(0, len(queries), 256):
            far = all_distances(queries[at : at + 256], sample)
            far[ids[at : at + 256][:, None] == self.ids] = np.inf
            if len(sample) >= self.k:
                reach[at : at + 256] = np.partition(far, self.k - 1, axis=1)[:, self.k - 1]
        return reach * (1 + 1e-9) + 1e-6


def within(index: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, query: np.ndarray, radius: int) -> np.ndarray:
    """Places of all codes within ``radius`` bits of the query's.

    ``index`` has the sorted values of each substring and whose they are.  Where a
    substring may be more than two bits off, there are more values to look up than
    codes, and all codes are compared.
    """
    off = radius // codes.shape[1]
    if off >= len(MASKS):
        return np.flatnonzero(np.bitwise_count(codes ^ query).sum(axis=1, dtype=np.int16) <= radius)
    found = np.zeros(len(codes), bool)
    for part, (values, owners) in enumerate(index):
        probes = MASKS[off] ^ query[part]
        first, last = np.searchsorted(values, probes, "left"), np.searchsorted(values, probes, "right")
        for a, b in zip(first[last > first], last[last > first], strict=True):
            found[owners[a:b]] = True
    places = np.flatnonzero(found)
    return places[np.bitwise_count(codes[places] ^ query).sum(axis=1, dtype=np.int16) <= radius]


def usable_part(part: pa.RecordBatch | pa.Table, dim: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) without unusable vectors and zero ones."""
    column = part.column(1)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    usable, vectors = matrix(column, dim)
    usable &= vectors.any(axis=1)
    return part.column(0).to_numpy()[usable], vectors[usable]


def nearest_neighbours(
    rows: DataFrame,
    queries: Column,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    k: int = 10,
    bits: int = 256,
    missed: float = 0.005,
    sample_rows: int = 10_000,
    values_at_once: int = 1 << 22,
) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest rows of each query row, nearest first.

    Rotations and radii are learned from at most about ``sample_rows`` rows; every row is
    coded, indexed and searched.  ``missed`` is the share of neighbours at a distance that
    the radius may leave out.  Distances are Euclidean, on the vectors as given; ties go to
    the smaller id.

    Rows with a null id take no part, nor do vectors that are null, zero or have a null
    or non-finite component.  Shorter vectors end in zeros.  Rows that repeat an id are
    rows of their own, but never neighbours of that id; a query given more than once is
    one query, with its smallest vector.  Other columns are ignored.  Queries are taken in
    parts of ``values_at_once`` components, each of which reads the table once.
    """
    spark = rows.sparkSession
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vec_col).alias("vec")]
    scan = rows.where(F.col(id_col).isNotNull() & F.col(vec_col).isNotNull()).select(*columns)
    total = scan.count()
    share = F.xxhash64("id", F.lit(7)) / float(2**64) + 0.5 <= min(1.0, sample_rows / max(total, 1))
    ids, sample = usable_part(scan.where(share).toArrow())
    result = None
    if len(ids):
        model = BinaryCodes(ids, sample, bits, k, missed)
        for part in query_parts(rows.where(F.col(id_col).isNotNull()), queries & F.col(vec_col).isNotNull(), vec_col, columns, values_at_once):
            found = search(scan, model, *usable_part(part, sample.shape[1]), k)
            result = found if result is None else result.unionByName(found)
    return spark.createDataFrame([], "query_id long, rank int, id long, distance double") if result is None else result


def search(scan: DataFrame, model: BinaryCodes, ids: np.ndarray, vectors: np.ndarray, k: int) -> DataFrame:
    """The nearest rows of one part of the queries; each task returns its ``k`` best for each."""
    order = np.lexsort((*vectors.T[::-1], ids))
    once = order[np.r_[True, np.diff(ids[order]) != 0]] if len(order) else order
    query_ids, asked = ids[once], vectors[once]
    reach = model.reach(query_ids, asked)

    def scan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, item, far = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        least = reach.copy()  # nothing farther can enter a query's result any more
        for batch in batches:
            for part in slices(batch, 1):
                ids, vectors = usable_part(part, asked.shape[1])
                wide = np.pad(asked, ((0, 0), (0, vectors.shape[1] - asked.shape[1])))
                codes, query_codes = model.codes(vectors), model.codes(wide)
                orders = [np.argsort(c, kind="stable") for c in codes.T]
                index = [(c[o], o) for c, o in zip(codes.T, orders, strict=True)]
                found = [(owner, item, far)]
                for q, radius in enumerate(model.radius(least).tolist()):
                    places = within(index, codes, query_codes[q], radius)
                    places = places[ids[places] != query_ids[q]]
                    away = distances(vectors[places], wide[q])
                    places, away = places[away <= least[q]], away[away <= least[q]]
                    found.append((np.full(len(places), q), ids[places], away))
                owner, item, far = (np.concatenate(x) for x in zip(*found, strict=True))
                kept = best(owner, -far, item, k)
                owner, item, far = owner[kept], item[kept], far[kept]
                full = np.flatnonzero(np.bincount(owner, minlength=len(least)) == k)
                least[full] = np.minimum(least[full], far[np.searchsorted(owner, full, "right") - 1])
        yield pa.record_batch([pa.array(query_ids[owner]), pa.array(item), pa.array(far)], names=["query_id", "id", "distance"])

    found = scan.mapInArrow(scan_rows, "query_id long, id long, distance double")
    return merged(found, ["query_id"], [F.col("distance"), F.col("id")], k).select("query_id", "rank", "id", "distance")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one, over the whole table."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    found = nearest_neighbours(rows, F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
