"""Regression trees, linear regression and error metrics over named feature columns."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.fields import is_finite
from tallyworks.sources.tables import create_small_dataframe
from tallyworks.storage.files import join_path
from tallyworks.storage.store import SaveModel, Store

TREE_MODEL_NAME = "tree"
NODE_SCHEMA = "node_id int, depth int, feature string, threshold double, row_count bigint, mean_label double"
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-10


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether none of ``columns`` is null, NaN or infinite. The result is never null."""
    checks = (is_finite(F.col(name).cast("double")) for name in columns)
    return reduce(and_, checks).eqNullSafe(True)


def rmse(prediction: Column, label: Column) -> Column:
    """Return an aggregate for the root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg((prediction - label) * (prediction - label)))


def mae(prediction: Column, label: Column) -> Column:
    """Return an aggregate for the mean absolute error, ignoring null predictions."""
    return F.avg(F.abs(prediction - label))


@dataclass(frozen=True)
class RegressionTree:
    """A fitted decision tree and its feature columns, which must be finite in every input row."""

    model: DecisionTreeRegressionModel
    features: Sequence[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        max_depth: int = 5,
        max_bins: int = 32,
        seed: int = 1,
    ) -> "RegressionTree":
        """Fit a tree that minimizes squared error. ``df`` must not be empty."""
        regressor = DecisionTreeRegressor(
            featuresCol="_vector",
            labelCol=label,
            maxDepth=max_depth,
            maxBins=max_bins,
            seed=seed,
        )
        return cls(regressor.fit(_assemble_features(df, features)), features)

    @classmethod
    def load(cls, store: Store) -> "RegressionTree":
        """Load the latest tree saved in ``store``."""
        (model_dir,) = store.folders(TREE_MODEL_NAME)
        return cls(DecisionTreeRegressionModel.load(model_dir), store.notes["features"])

    def save(self, store: Store) -> None:
        """Commit the tree and its feature names to ``store``."""
        store.commit(
            {TREE_MODEL_NAME: SaveModel(self.model)}, features=list(self.features)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a batch or streaming DataFrame."""
        return self.model.transform(_assemble_features(df, self.features)).drop(
            "_vector"
        )


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_vector").transform(df)


def read_tree_nodes(store: Store) -> DataFrame:
    """Return the split rules of the tree saved in ``store``, one row per node.

    The root is node 1. Node n routes rows whose ``feature`` is at most ``threshold`` to node 2n and
    the rest to node 2n + 1. Both columns are null for leaves. The result is empty if the store has
    no tree.
    """
    if TREE_MODEL_NAME not in store:
        return create_small_dataframe(store.spark, [], NODE_SCHEMA)
    (model_dir,) = store.folders(TREE_MODEL_NAME)
    nodes = {
        node.id: node
        for node in store.spark.read.parquet(join_path(model_dir, "data")).collect()
    }

    def traverse(saved_id: int, node_id: int) -> Iterator[tuple]:
        node = nodes[saved_id]
        rule = (None, None)
        if node.leftChild >= 0:
            feature = store.notes["features"][node.split.featureIndex]
            rule = (feature, node.split.leftCategoriesOrThreshold[0])
            yield from traverse(node.leftChild, 2 * node_id)
            yield from traverse(node.rightChild, 2 * node_id + 1)
        yield (node_id, node_id.bit_length() - 1, *rule, node.rawCount, node.prediction)

    return create_small_dataframe(store.spark, sorted(traverse(0, 1)), NODE_SCHEMA)


@dataclass(frozen=True)
class LinearFit:
    """A least-squares fit. Feature-label ``correlations`` are None if the label is constant."""

    intercept: float
    coefficients: dict[str, float]
    correlations: dict[str, float | None]

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        return self.intercept + sum(
            F.col(name) * c for name, c in self.coefficients.items()
        )


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], label: str
) -> LinearFit | None:
    """Fit ordinary least squares with an intercept, or return None if the fit is not unique.

    A single pass computes centred moments, which are numerically stable even when features have
    large offsets or very different scales. Unlike ``LinearRegression``, this detects collinearity.
    """
    columns = [F.col(name).cast("double") for name in (*features, label)]
    moments = df.agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, columns)).alias("means"),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(columns, 2))
        ),
    ).first()
    count, means, upper_triangle = moments
    if count <= len(features):
        return None

    covariance = np.empty((len(columns), len(columns)))
    upper_indices = np.triu_indices(len(columns))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
    *feature_stds, label_std = np.sqrt(np.diag(covariance))
    if min(feature_stds) == 0:
        return None
    correlation = covariance[:-1, :-1] / np.outer(feature_stds, feature_stds)
    if np.linalg.eigvalsh(correlation).min() < COLLINEARITY_TOLERANCE:
        return None

    scaled_label_cov = covariance[:-1, -1] / feature_stds
    coefficients = np.linalg.solve(correlation, scaled_label_cov) / feature_stds
    correlations = [
        float(value / label_std) if label_std else None for value in scaled_label_cov
    ]
    return LinearFit(
        intercept=float(means[-1] - coefficients @ means[:-1]),
        coefficients=dict(zip(features, coefficients.tolist())),
        correlations=dict(zip(features, correlations)),
    )
