"""Gradient-boosted trees for binary classification, trained with SQL aggregates and scored as one SQL expression."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row

from duebook.functions.sql import columns, case_when, literal
from duebook.operators.lineage import cached, checkpoint

_ROWS_PER_TASK = 100_000
# Gradients are summed as integer multiples of this step so the model does not depend on row order.
_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 leaf penalty; a split must reduce the loss by more than ``min_gain``."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n routes values <= its threshold to node 2n, and the rest to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf(self) -> str:
        """Return a SQL expression for a row's leaf id."""
        return self._descent(1, {})

    def value(self) -> str:
        """Return a SQL expression for the tree's contribution to a row's log-odds."""
        return self._descent(1, self.values)

    def _descent(self, node: int, leaf_values: dict[int, float]) -> str:
        if node not in self.splits:
            return literal(leaf_values.get(node, node))
        feature, threshold = self.splits[node]
        left = self._descent(2 * node, leaf_values)
        right = self._descent(2 * node + 1, leaf_values)
        return f"if({feature} <= {literal(threshold)}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble that predicts log-odds as ``bias`` plus the summed outputs of ``trees``."""

    bias: float
    trees: list[Tree]

    def probability(self) -> str:
        """Return a SQL expression over the feature columns for the probability of the positive class."""
        log_odds = " + ".join(
            [literal(self.bias), *(tree.value() for tree in self.trees)]
        )
        return f"(1 / (1 + exp(-({log_odds}))))"


def fit_boosted_trees(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit trees with Newton boosting on the logistic loss. Features and the boolean ``label`` must not be null.

    Features are binned by quantile, and rows with identical bins are aggregated. Each tree level runs one
    aggregation, which returns at most one row per leaf, feature and bin. Training stops early when no split
    exceeds the minimum gain. Empty input gives a model that always predicts 0.5.
    """
    binned = checkpoint(_bin_features(examples, features, label, params.bins))
    n_rows, positives, total = binned.selectExpr(
        "count(*)", "sum(positives)", "sum(total)"
    ).first()
    if not n_rows:
        return BoostedTrees(0.0, [])
    model = BoostedTrees(math.log((positives + 0.5) / (total - positives + 0.5)), [])
    with cached(binned.coalesce(math.ceil(n_rows / _ROWS_PER_TASK))) as binned:
        for _ in range(params.trees):
            tree = Tree()
            for level in range(params.depth):
                histogram = _compute_gradient_histogram(
                    binned, features, model, tree, level
                )
                for node, bins in groupby(histogram, lambda row: row.node):
                    _split(tree, node, bins, features, params)
                if not any(node >= 1 << level for node in tree.splits):
                    break
            if not tree.splits:
                break
            model.trees.append(tree)
    return model


def _bin_features(
    examples: DataFrame, features: Sequence[str], label: str, n_bins: int
) -> DataFrame:
    """Bin features by quantile, and count the ``total`` examples and ``positives`` per combination of bins."""
    probabilities = literal([i / n_bins for i in range(n_bins)])
    quantiles = examples.selectExpr(
        *(f"percentile({name}, {probabilities})" for name in features)
    ).first()
    bin_exprs = {}
    for name, edges in zip(features, quantiles, strict=True):
        conditions = {
            edge: f"{name} <= {literal(edge)}" for edge in sorted(set(edges or [0.0]))
        }
        bin_exprs[name] = case_when(conditions, math.inf)
    return examples.groupBy(*columns(**bin_exprs)).agg(
        *columns(positives=f"count_if({label})", total="count(*)")
    )


def _compute_gradient_histogram(
    binned: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    tree: Tree,
    level: int,
) -> list[Row]:
    """Return gradient and Hessian sums for the leaves at ``level``, grouped and sorted by leaf, feature and bin."""
    derivatives = {
        "slope": "chance * total - positives",
        "curve": "chance * (1 - chance) * total",
    }
    sums = {
        name: f"sum(bigint(({term}) / {literal(_QUANTIZATION_STEP)})) * {literal(_QUANTIZATION_STEP)}"
        for name, term in derivatives.items()
    }
    return sorted(
        binned.selectExpr(
            "*", f"{tree.leaf()} AS node", f"{model.probability()} AS chance"
        )
        .filter(f"node >= {1 << level}")
        .selectExpr("*", f"posexplode(array({', '.join(features)})) AS (feature, edge)")
        .groupBy("node", "feature", "edge")
        .agg(*columns(**sums))
        .collect()
    )


def _split(
    tree: Tree,
    node: int,
    histogram: Iterable[Row],
    features: Sequence[str],
    params: BoostingParams,
) -> None:
    """Apply the best split to a leaf if its gain exceeds ``min_gain``. Ties go to the first candidate."""
    best_gain = params.min_gain
    for feature, bins in groupby(histogram, lambda row: row.feature):
        _, _, edges, gradients, hessians = zip(*bins, strict=True)
        total_grad = sum(gradients)
        total_hess = sum(hessians)
        for edge, grad, hess in zip(
            edges[:-1], accumulate(gradients), accumulate(hessians), strict=False
        ):
            child_stats = (
                (grad, hess + params.ridge),
                (total_grad - grad, total_hess - hess + params.ridge),
            )
            gain = (
                sum(g * g / h for g, h in child_stats)
                - total_grad**2 / (total_hess + params.ridge)
            ) / 2
            if gain > best_gain:
                best_gain = gain
                tree.splits[node] = (features[feature], edge)
                tree.values[2 * node], tree.values[2 * node + 1] = (
                    -params.learning_rate * g / h for g, h in child_stats
                )
