"""Helpers for operators that set a table's vectors against chosen query rows.

The query rows are taken in parts whose size is bounded, and each part is sent to
the tasks that scan the table.  Neither the table nor the list of queries is ever held
as a whole, and no pair is shuffled but a task's best ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vector components that a task or the driver takes at once.
VALUES = 1 << 22


def matrix(column: pa.Array, dim: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(usable, vectors as rows) of a list column, with at least ``dim`` columns.

    Shorter vectors end in zeros.  Null vectors and those with a null or non-finite
    component aren't usable.
    """
    sizes = pa.compute.fill_null(pa.compute.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(int)
    rows = np.zeros((len(sizes), max(dim, sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(rows).all(axis=1), rows


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most about ``VALUES`` components."""
    if len(batch):
        longest = max(1, pa.compute.max(pa.compute.list_value_length(batch[column])).as_py() or 1)
        step = max(1, VALUES // longest)
        for at in range(0, len(batch), step):
            yield batch[at : at + step]


def query_parts(rows: DataFrame, chosen: Column, vec_col: str, columns: list[Column], values: int = VALUES) -> Iterator[pa.Table]:
    """The chosen rows' ``columns``, in parts of about ``values`` vector components."""
    queries = rows.where(chosen)
    size = queries.agg(F.count("*").alias("n"), F.max(F.size(vec_col)).alias("dim")).first()
    parts = -(-size["n"] * max(size["dim"] or 1, 1) // values)
    of = F.pmod(F.xxhash64(columns[0]), F.lit(max(parts, 1)))
    for part in range(parts):
        yield queries.where(of == part).select(*columns).toArrow()


def best(owner: np.ndarray, score: np.ndarray, item: np.ndarray, k: int) -> np.ndarray:
    """Places of each owner's ``k`` highest scores, ties to the smaller item, by owner and rank."""
    order = np.lexsort((item, -score, owner))
    owner = owner[order]
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.empty(0, int)
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(np.r_[starts, len(owner)]))
    return order[rank < k]


def merged(found: DataFrame, owner: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each owner over all tasks, with their ``rank`` from 1."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*owner).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
