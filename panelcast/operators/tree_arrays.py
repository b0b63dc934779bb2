"""A fitted forecaster's trees as arrays, for tasks that score rows many times in a row.

``PipelineModel.transform`` sends the whole model to the executors at each call.  That is
fine for one batch, but not for forecasts that feed the next hour's inputs.  As arrays the
trees are sent once, and a task scores all its rows in a few numpy steps.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel

from panelcast.operators.boosted import tree_model

NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|(Else) \(|Predict: (\S+)|Tree \d+ \(weight (\S+)\)")


@dataclass(frozen=True)
class TreeArrays:
    """All trees' nodes in one sequence; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    weights: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """The weighted sum of the trees' values for each row of ``inputs``."""
        rows = np.arange(len(inputs))[:, None]
        at, before = np.tile(self.roots, (len(inputs), 1)), None
        while before is None or (at != before).any():
            before = at
            at = np.where(inputs[rows, self.feature[at]] <= self.threshold[at], self.below[at], self.above[at])
        return (self.value[at] * self.weights).sum(axis=1)


def tree_arrays(model: PipelineModel) -> TreeArrays:
    """The trees of a fitted forecaster, from MLlib's description of them (numeric splits only)."""
    trees = tree_model(model)
    nodes, roots, weights, undecided = [], [], [], []
    for feature, threshold, other, value, weight in NODE.findall(trees.toDebugString):
        here = len(nodes)
        if weight:
            roots.append(here)
            weights.append(float(weight))
        elif other:
            nodes[undecided.pop()][3] = here
        elif value:
            nodes.append([0, 0.0, here, here, float(value)])
        else:
            undecided.append(here)
            nodes.append([int(feature), float(threshold), here + 1, here, 0.0])
    if len(nodes) != trees.totalNumNodes or len(roots) != trees.getNumTrees:
        raise ValueError(f"read {len(nodes)} nodes of {len(roots)} trees, but the model has {trees.totalNumNodes} of {trees.getNumTrees}")
    feature, threshold, below, above, value = (np.array(c) for c in zip(*nodes))
    return TreeArrays(feature, threshold, below, above, value, np.array(roots), np.array(weights))
