"""Regression models for house price per unit area from age, transit distance and nearby shops."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.chance import assign_split
from tallyworks.operators.regression import (
    RegressionTree,
    all_finite,
    fit_linear_regression,
    mae,
    rmse,
    read_tree_nodes,
)
from tallyworks.session import run_concurrently
from tallyworks.sources.deliveries import VERDICT_OK, QUARANTINE_TABLE
from tallyworks.sources.feeds import SALES
from tallyworks.sources.tables import read_table, create_small_dataframe, table_path
from tallyworks.storage.scratch import materialize, new_scratch_folder
from tallyworks.storage.store import Replace, Store

FEATURES = ("house_age", "distance_to_mrt", "convenience_stores")
LABEL = "unit_price"
LOCATION_COLUMNS = ("latitude", "longitude")
TRAIN, TEST = "train", "test"
EVEN_SPLIT_WEIGHTS = {TRAIN: 0.5, TEST: 0.5}
HELD_OUT, FITTED = "held_out", "fitted"

VALIDATION_SCHEMA = "max_depth int, fold int, test_count bigint, baseline_rmse double, rmse double, is_best boolean"
LINEAR_FIT_SCHEMA = "term string, coefficient double, price_correlation double, sale_count bigint, rmse double"


def finite_price() -> Column:
    """Return the sale price if it is finite, otherwise null."""
    return F.when(all_finite([LABEL]), F.col(LABEL))


def verdict() -> Column:
    """Classify a sale as 'bad_features' (cannot be scored), 'unpriced' (scoring only) or 'ok'."""
    failure_reason = F.when(~all_finite(FEATURES), "bad_features").when(
        ~all_finite([LABEL]), "unpriced"
    )
    return failure_reason.otherwise(VERDICT_OK)


def filter_usable_sales(sales: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the sale number, features, price and ``also`` columns of sales valid for training."""
    return sales.filter(all_finite([*FEATURES, LABEL])).select(
        "sale_no", *FEATURES, LABEL, *also
    )


def with_features(sales: DataFrame) -> DataFrame:
    """Return each sale's feature array, label and validation verdict."""
    features = F.array(*(F.col(name).cast("double") for name in FEATURES))
    return sales.select(
        "sale_no",
        F.when(all_finite(FEATURES), features).alias("features"),
        finite_price().alias("label"),
        verdict().alias("verdict"),
    )


def split_sales(
    sales: DataFrame, seeds: Sequence[int], weights: Mapping[str, float]
) -> DataFrame:
    """Assign each sale a split (``side``) per seed, independent of other rows and partitioning."""
    sale_no = F.col("sale_no")
    splits = (
        F.struct(
            F.lit(seed).alias("seed"),
            assign_split(sale_no, weights, seed).alias("side"),
        )
        for seed in seeds
    )
    return sales.select("sale_no", F.inline(F.array(*splits)))


def fit_price_tree(
    training: DataFrame, max_depth: int = 5, seed: int = 1
) -> RegressionTree | None:
    """Fit a price regression tree on valid sales, or return None if ``training`` is empty."""
    if training.isEmpty():
        return None
    return RegressionTree.fit(training, FEATURES, LABEL, max_depth, seed=seed)


def with_predicted_price(tree: RegressionTree | None, sales: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to sales with finite features; null if ``tree`` is None."""
    if tree is None:
        return sales.withColumn("prediction", F.lit(None).cast("double"))
    return tree.predict(sales)


def evaluate_price_tree(sales: DataFrame, is_training: Column) -> DataFrame:
    """Fit a tree and compute its train and test metrics alongside a mean-price baseline."""
    valid_sales = filter_usable_sales(sales)
    training = valid_sales.filter(is_training)
    price = F.col(LABEL)
    prediction = F.col("prediction")
    metrics = (
        with_predicted_price(fit_price_tree(training), valid_sales)
        .withColumn("mean_price", training.agg(F.avg(LABEL)).scalar())
        .groupBy(F.when(is_training, TRAIN).otherwise(TEST).alias("side"))
        .agg(
            F.count("*").alias("sale_count"),
            F.stddev_pop(price).alias("label_sd"),
            rmse(F.col("mean_price"), price).alias("baseline_rmse"),
            rmse(prediction, price).alias("rmse"),
            mae(prediction, price).alias("mae"),
        )
        .withColumn("r2", 1 - F.pow(F.try_divide("rmse", "label_sd"), 2))
    )
    rows = metrics.collect()
    return create_small_dataframe(
        sales.sparkSession, rows if len(rows) == 2 else [], metrics.schema.toDDL()
    )


def compute_errors_by_area(
    sales: DataFrame, is_training: Column, cell_degrees: float = 0.01
) -> DataFrame:
    """Fit a tree and compute its test errors per latitude/longitude grid cell.

    A cell is identified by its south-west corner, which is null for sales without a location. A
    positive ``mean_error`` means that the tree overestimates prices in that cell.
    """
    valid_sales = filter_usable_sales(sales, also=LOCATION_COLUMNS)
    scored = with_predicted_price(
        fit_price_tree(valid_sales.filter(is_training)), valid_sales
    )
    price = F.col(LABEL)
    prediction = F.col("prediction")
    cell_corner = (
        F.when(
            all_finite(LOCATION_COLUMNS),
            F.floor(F.col(name) / cell_degrees) * cell_degrees,
        ).alias(name)
        for name in LOCATION_COLUMNS
    )
    return (
        scored.filter(~is_training)
        .groupBy(*cell_corner)
        .agg(
            F.count("*").alias("sale_count"),
            F.avg(price).alias("mean_price"),
            F.avg(prediction - price).alias("mean_error"),
            rmse(prediction, price).alias("rmse"),
        )
    )


def cross_validate(
    sales: DataFrame, depths: Sequence[int] = (2, 5, 8), num_folds: int = 3
) -> DataFrame:
    """Run k-fold cross-validation and return the RMSE for each tree depth and fold."""
    spark = sales.sparkSession
    valid_sales = filter_usable_sales(sales).withColumn(
        "fold", F.pmod("sale_no", F.lit(num_folds))
    )

    def evaluate_fold(depth: int, fold: int) -> tuple:
        training = valid_sales.filter(F.col("fold") != fold)
        test = valid_sales.filter(F.col("fold") == fold)
        scored = with_predicted_price(fit_price_tree(training, depth), test)
        scored = scored.withColumn("mean_price", training.agg(F.avg(LABEL)).scalar())
        metrics = (
            rmse(F.col(name), F.col(LABEL)) for name in ("mean_price", "prediction")
        )
        return (depth, fold, *scored.agg(F.count("*"), *metrics).first())

    rows = run_concurrently(
        spark,
        [partial(evaluate_fold, *args) for args in product(depths, range(num_folds))],
    )
    errors_by_depth: dict[int, list[float]] = {}
    for depth, *_, error in rows:
        if error is not None:
            errors_by_depth.setdefault(depth, []).append(error)
    best_depth = min(
        errors_by_depth,
        key=lambda d: (fmean(errors_by_depth[d]), d),
        default=min(depths),
    )
    return create_small_dataframe(
        spark, [(*row, row[0] == best_depth) for row in rows], VALIDATION_SCHEMA
    )


def fit_price_regression(sales: DataFrame) -> DataFrame:
    """Return least-squares coefficients for all valid sales, or no rows if the fit is not unique."""
    valid_sales = filter_usable_sales(sales)
    model = fit_linear_regression(valid_sales, FEATURES, LABEL)
    rows = []
    if model:
        metrics = valid_sales.agg(
            F.count("*"), rmse(model.prediction(), F.col(LABEL))
        ).first()
        rows.append(("intercept", model.intercept, None, *metrics))
        for name in FEATURES:
            rows.append(
                (name, model.coefficients[name], model.correlations[name], *metrics)
            )
    return create_small_dataframe(sales.sparkSession, rows, LINEAR_FIT_SCHEMA)


def predict_prices(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    seed: int = 1,
    test_fraction: float = 0.5,
) -> Store:
    """Fit a tree on a random training split and write actual and predicted prices.

    Test rows go to the ``held_out`` table and training rows to ``fitted``. Sales with a missing
    feature or price are quarantined.
    """
    sales = materialize(SALES.read(spark, input_path), "sales")
    weights = {TRAIN: 1 - test_fraction, TEST: test_fraction}
    is_training = assign_split(F.col("sale_no"), weights, seed) == TRAIN
    training = filter_usable_sales(sales).filter(is_training)
    test = filter_usable_sales(sales).filter(~is_training)
    tree = fit_price_tree(training, seed=seed)

    def build_output(df: DataFrame) -> Replace:
        columns = F.col(LABEL).alias("label"), F.round("prediction", 2).alias(
            "prediction"
        )
        return Replace(with_predicted_price(tree, df).select("sale_no", *columns))

    invalid_sales = sales.withColumn("verdict", verdict()).filter(
        F.col("verdict") != VERDICT_OK
    )
    store = Store(spark, output_path)
    store.commit(
        {
            HELD_OUT: build_output(test),
            FITTED: build_output(training),
            QUARANTINE_TABLE: Replace(invalid_sales),
        }
    )
    return store


def train_price_tree(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    max_depth: int = 5,
    seed: int = 1,
) -> Store:
    """Fit the price tree on all valid sales and save it. Nothing is saved if there are none."""
    store = Store(spark, output_path)
    if tree := fit_price_tree(
        filter_usable_sales(SALES.read(spark, input_path)), max_depth, seed
    ):
        tree.save(store)
    return store


def predict_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid sale's actual and predicted price, flagging the held-out sales."""
    sales_path = table_path(data_dir, "real_estate")
    store = predict_prices(spark, sales_path, new_scratch_folder(spark, "prices"))
    held_out, fitted = (
        store.read(name).withColumn("held_out", F.lit(name == HELD_OUT))
        for name in (HELD_OUT, FITTED)
    )
    return held_out.union(fitted).select("sale_no", "held_out", "label", "prediction")


def house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's feature vector and whether it is valid for training or scoring."""
    return with_features(read_table(spark, data_dir, "real_estate"))


def house_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two independent, deterministic 50/50 train/test splits of the sales."""
    return split_sales(
        read_table(spark, data_dir, "real_estate"),
        seeds=(1, 2),
        weights=EVEN_SPLIT_WEIGHTS,
    )


def house_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the price tree, then return its decision rules as a human-readable table."""
    sales_path = table_path(data_dir, "real_estate")
    store = train_price_tree(spark, sales_path, new_scratch_folder(spark, "tree"))
    column_renames = {"row_count": "sale_count", "mean_label": "mean_price"}
    return read_tree_nodes(store).withColumnsRenamed(column_renames)


def house_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report tree metrics on the train (even sale numbers) and test (odd sale numbers) splits."""
    return evaluate_price_tree(
        read_table(spark, data_dir, "real_estate"), F.col("sale_no") % 2 == 0
    )


def house_price_errors_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price tree's errors by area, revealing effects its three features miss."""
    is_training = assign_split(F.col("sale_no"), EVEN_SPLIT_WEIGHTS, seed=1) == TRAIN
    return compute_errors_by_area(
        read_table(spark, data_dir, "real_estate"), is_training
    )


def house_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate tree depths to check that the default suits the dataset size."""
    return cross_validate(read_table(spark, data_dir, "real_estate"))


def house_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression on the same features as a simple baseline for the tree."""
    return fit_price_regression(read_table(spark, data_dir, "real_estate"))
