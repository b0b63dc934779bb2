"""Hard-negative mining by lists that the anchors of a cluster share.

An anchor's hard negatives are rows of other labels that score nearly as high as one
of its positives.  Anchors are clustered by direction.  No member of a cluster can
score higher with a row than the row's length times the cosine of its angle to the
centre less the cluster's own width.  So candidates are sorted by this bound once for
each cluster, and every member walks that list until the bound shows that nothing
further on can enter its result.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.vectors import best, matrix, merged, query_parts, slices

#: Candidates that a cluster's members score at each step along their list.
STEP = 1024


def scaled(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for whole numbers, as long as the result fits 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def clustered(vectors: np.ndarray, rounds: int = 5, seed: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster of each vector, centres, widths): about as many clusters as members in each."""
    points = directions(vectors)
    count = max(1, round(len(points) ** 0.5))
    centres = points[np.random.default_rng(seed).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        of = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, points)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, directions(sums), centres)
    of = (points @ centres.T).argmax(axis=1)
    angles = np.arccos(np.clip((points * centres[of]).sum(axis=1), -1, 1))
    widths = np.zeros(count)
    np.maximum.at(widths, of, angles)
    return of, centres, widths


@dataclass
class Walkers:
    """Searches for the ``k`` best rows of an anchor with scores from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int

    def search(self, rows: DataFrame, scale: int) -> DataFrame:
        """(walker, item, score): each task's best rows."""
        cluster_of, centres, widths = clustered(self.vectors)
        lengths = np.linalg.norm(self.vectors, axis=1)

        def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            owner, score, item = (np.empty(0, np.int64) for _ in range(3))
            least = self.low.copy()  # scores below it can't enter a walker's result any more
            for batch in batches:
                for part in slices(batch, 2):
                    usable, vectors = matrix(part[2], self.vectors.shape[1])
                    ids, labels = (part[i].to_numpy()[usable] for i in (0, 1))
                    vectors = scaled(vectors[usable], scale)
                    own = np.pad(self.vectors, ((0, 0), (0, vectors.shape[1] - self.vectors.shape[1])))
                    centre = np.pad(centres, ((0, 0), (0, vectors.shape[1] - centres.shape[1])))
                    size = np.linalg.norm(vectors, axis=1)
                    angles = np.arccos(np.clip(directions(vectors) @ centre.T, -1, 1))
                    for c in range(len(centres)):
                        members = np.flatnonzero(cluster_of == c)
                        bound = size * np.cos(np.maximum(angles[:, c] - widths[c] - 1e-6, 0))
                        shared = np.argsort(-bound, kind="stable")
                        for at in range(0, len(shared), STEP):
                            reach = lengths[members] * bound[shared[at]]
                            members = members[reach + 1e-6 * np.abs(reach) + 1e-6 >= least[members]]
                            if not len(members):
                                break
                            near = shared[at : at + STEP]
                            found = inner_products(own[members], vectors[near])
                            fits = (found >= least[members][:, None]) & (found <= self.high[members][:, None])
                            fits &= (labels[near] == self.labels[members][:, None]) == self.same_label
                            fits &= ids[near] != self.ids[members][:, None]
                            i, j = np.nonzero(fits)
                            if not len(i):
                                continue
                            owner = np.concatenate([owner, members[i]])
                            score, item = np.concatenate([score, found[i, j]]), np.concatenate([item, ids[near[j]]])
                            kept = best(owner, score, item, self.k)
                            owner, score, item = owner[kept], score[kept], item[kept]
                            full = np.flatnonzero(np.bincount(owner, minlength=len(least)) == self.k)
                            least[full] = np.maximum(least[full], score[np.searchsorted(owner, full, "right") - 1])
            yield pa.record_batch([pa.array(x) for x in (owner, item, score)], names=["walker", "item", "score"])

        found = rows.mapInArrow(walk, "walker long, item long, score long")
        return merged(found, ["walker"], [F.desc("score"), F.col("item")], self.k)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    values_at_once: int = 1 << 22,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are scaled and rounded down, so scores are whole numbers: the inner
    products with the anchor.  For each anchor and each of its ``positives`` best rows
    of the same label, these are the ``negatives`` best rows of other labels with at least
    ``least_percent`` percent of the positive's score and at most all of it.  Ties go to the
    smaller id.

    Rows with a null id or label take no part, nor do those whose vector is null or
    has a null or non-finite component.  Shorter vectors end in zeros.  Rows that
    repeat an id are rows of their own, but never partners of that id; an anchor given
    more than once is one anchor, with its smallest vector.  Other columns are ignored.
    The anchors are taken in parts of ``values_at_once`` components, each of which reads
    the table twice.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vec_col).alias("vec")]
    labelled = rows.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    scan = labelled.select(*columns)
    result = None
    for part in query_parts(labelled, anchors & F.col(vec_col).isNotNull(), vec_col, columns, values_at_once):
        part = part.combine_chunks()
        usable, vectors = matrix(pa.concat_arrays(part["vec"].chunks) if part.num_rows else pa.array([], pa.list_(pa.float64())))
        ids, labels = (part[c].to_numpy()[usable] for c in ("id", "label"))
        vectors = scaled(vectors[usable], scale)
        order = np.lexsort((*vectors.T[::-1], ids))
        once = order[np.r_[True, np.diff(ids[order]) != 0]] if len(order) else order
        ids, labels, vectors = ids[once], labels[once], vectors[once]
        if not len(ids):
            continue
        whole = np.iinfo(np.int64)
        free = Walkers(ids, labels, vectors, np.full(len(ids), whole.min), np.full(len(ids), whole.max), True, positives)
        near = free.search(scan, scale).select("walker", "item", "score").toArrow()
        anchor, positive, score = (near[c].to_numpy() for c in ("walker", "item", "score"))
        if not len(anchor):
            continue
        low = -((-least_percent * score) // 100)
        search = Walkers(ids[anchor], labels[anchor], vectors[anchor], low, score, False, negatives)
        pairs = pa.table({"walker": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
        found = search.search(scan, scale).join(rows.sparkSession.createDataFrame(pairs), "walker").select(
            "anchor_id", "positive_id", "rank", F.col("item").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        result = found if result is None else result.unionByName(found)
    names = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return rows.sparkSession.createDataFrame([], names) if result is None else result
