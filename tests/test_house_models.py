"""Tests for house price models against their invariants and brute-force NumPy results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyworks.operators.regression import RegressionTree
from tallyworks.plans import houses
from tallyworks.plans.houses import FEATURES, LABEL
from tallyworks.sources.deliveries import QUARANTINE_TABLE
from tallyworks.sources.tables import read_table, table_path
from tallyworks.storage.store import Store
from tallyworks.streaming.pricing import house_price_scoring_stream
from tests.odd_tables import SALES_HEADER, write_table
from tests.support import assert_rows, write_file_atomically, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_finite_sales(data_dir, columns=(*FEATURES, LABEL)):
    sales = (
        pd.read_parquet(table_path(data_dir, "real_estate"))
        .set_index("sale_no")
        .sort_index()
    )
    return sales[np.isfinite(sales[list(columns)]).all(axis=1)]


def index_by_sale_no(df):
    return df.toPandas().set_index("sale_no").sort_index()


def rms(values):
    return float(np.sqrt(np.nanmean(np.square(values))))


def is_about_half(flags):
    return abs(flags.sum() - len(flags) / 2) <= 2.5 * len(flags) ** 0.5


def sum_squared_error(prices):
    return float(((prices - prices.mean()) ** 2).sum())


def test_prediction_equals_mean_training_label_of_leaf(spark, data_dir):
    sales = read_finite_sales(data_dir)
    result = index_by_sale_no(houses.predict_house_prices(spark, data_dir))
    assert result.label.equals(sales[LABEL]) and is_about_half(result.held_out)
    leaf_means = result[~result.held_out].groupby("prediction").label.mean()
    assert set(result.prediction) == set(leaf_means.index) and len(leaf_means) <= 32
    assert np.abs(leaf_means - leaf_means.index).max() <= 0.0051
    held_out = result[result.held_out]
    assert rms(held_out.prediction - held_out.label) < 0.8 * held_out.label.std()


def test_scores_sales_files_and_quarantines_invalid_rows(spark, tmp_path):
    lines = [f"{n},2022,{n % 2},100,3,0,0,{10 + n % 2}" for n in range(40)]
    lines += ["98,2022,new,100,3,0,0,10", "99,2022,1,100,3,0,0,"]
    input_dir = write_file_atomically(
        tmp_path / "inbox", "sales.csv", [SALES_HEADER, *lines]
    )
    store = houses.predict_prices(spark, input_dir, str(tmp_path / "output"), seed=4)
    held_out = collect_rows(store.read(houses.HELD_OUT))
    assert held_out and all(label == prediction for _, label, prediction in held_out)
    quarantine_df = store.read(QUARANTINE_TABLE).select("sale_no", "verdict")
    assert_rows(quarantine_df, [(98, "bad_features"), (99, "unpriced")])


def test_split_is_balanced_across_subgroups_and_varies_by_seed(spark, sample_dir):
    sales = read_finite_sales(sample_dir, columns=())
    is_test = (
        index_by_sale_no(houses.house_split(spark, sample_dir))
        .pivot(columns="seed")
        .side
        == "test"
    )
    groups = [sales, sales[: len(sales) // 2], sales[sales.index % 2 == 0]]
    groups += [group for _, group in sales.groupby("convenience_stores", dropna=False)]
    assert all(
        is_about_half(is_test[seed][group.index]) for seed in (1, 2) for group in groups
    )
    assert is_about_half(is_test[1] == is_test[2])


def test_split_assignment_is_stable_after_filter_and_repartition(spark, odd_dir):
    subset_df = (
        read_table(spark, odd_dir, "real_estate")
        .where("sale_no % 3 = 0")
        .repartition(5)
    )
    expected = collect_rows(houses.house_split(spark, odd_dir).where("sale_no % 3 = 0"))
    assert_rows(
        houses.split_sales(subset_df, (1, 2), houses.EVEN_SPLIT_WEIGHTS), expected
    )


def test_tree_node_statistics_match_node_samples(spark, data_dir):
    nodes = {
        node.node_id: node
        for node in houses.house_tree_nodes(spark, data_dir).collect()
    }
    sales, gains = read_finite_sales(data_dir), {}

    def validate_and_count_leaves(node_id, depth, samples):
        node = nodes.pop(node_id)
        assert (node.depth, node.sale_count) == (depth, len(samples))
        assert node.mean_price == pytest.approx(samples[LABEL].mean())
        if node.feature is None:
            assert node.threshold is None
            return 1
        left_mask = samples[node.feature] <= node.threshold
        children = [samples[left_mask], samples[~left_mask]]
        gains[node_id] = sum_squared_error(samples[LABEL]) - sum(
            sum_squared_error(child[LABEL]) for child in children
        )
        return sum(
            validate_and_count_leaves(2 * node_id + n, depth + 1, child)
            for n, child in enumerate(children)
        )

    assert (
        validate_and_count_leaves(1, 0, sales) >= 16
        and not nodes
        and min(gains.values()) > 0
    )
    for feature in FEATURES:
        residual_stats = (
            (sales[LABEL] - sales[LABEL].mean())
            .groupby(sales[feature])
            .agg(["sum", "size"])
        )
        left_sum, left_count = residual_stats.cumsum().iloc[:-1].to_numpy().T
        assert (
            gains[1]
            >= 0.9
            * (left_sum**2 * (1 / left_count + 1 / (len(sales) - left_count))).max()
        )


def test_tree_predictions_are_unchanged_after_save_and_load(spark, odd_dir, tmp_path):
    sales_df = houses.filter_usable_sales(read_table(spark, odd_dir, "real_estate"))
    tree = houses.fit_price_tree(sales_df)
    tree.save(Store(spark, tmp_path))
    loaded_tree = RegressionTree.load(Store(spark, tmp_path))
    assert_rows(loaded_tree.predict(sales_df), collect_rows(tree.predict(sales_df)))


def test_metrics_compare_tree_with_training_mean_baseline(spark, data_dir):
    prices = read_finite_sales(data_dir)[LABEL]
    splits = {
        "train": prices[prices.index % 2 == 0],
        "test": prices[prices.index % 2 == 1],
    }
    rows = houses.house_price_metrics(spark, data_dir).collect()
    assert {row.side for row in rows} == set(splits)
    for row in rows:
        labels = splits[row.side]
        expected = (
            len(labels),
            labels.std(ddof=0),
            rms(labels - splits["train"].mean()),
        )
        assert (row.sale_count, row.label_sd, row.baseline_rmse) == pytest.approx(
            expected
        )
        assert row.mae <= row.rmse < 0.8 * row.baseline_rmse
        assert row.r2 == pytest.approx(1 - (row.rmse / row.label_sd) ** 2)


def test_held_out_sales_do_not_leak_into_training(spark, tmp_path):
    # House age determines price, but the tree can only predict it for ages seen in training.
    sales = [(n, 0, n % 6, 0, 0, 0, 0, 10.0 * (n % 6)) for n in range(60)]
    write_table(tmp_path, "real_estate", sales)
    rmse_by_split = dict(
        houses.house_price_metrics(spark, str(tmp_path))
        .select("side", "rmse")
        .collect()
    )
    assert rmse_by_split == {"train": 0, "test": 10}
    folds = houses.house_tree_cross_validation(spark, str(tmp_path)).collect()
    assert all(row.rmse >= 10 for row in folds)


def test_cross_validation_selects_depth_with_lowest_mean_rmse(spark, data_dir):
    prices = read_finite_sales(data_dir)[LABEL]
    actual_df = houses.house_tree_cross_validation(spark, data_dir)
    fold_ids = prices.index % 3
    folds = [(prices[fold_ids == f], prices[fold_ids != f].mean()) for f in range(3)]
    expected = [
        (depth, fold, len(test_labels), rms(test_labels - train_mean))
        for depth in (2, 5, 8)
        for fold, (test_labels, train_mean) in enumerate(folds)
    ]
    assert_rows(actual_df.drop("rmse", "is_best"), expected)
    metrics = actual_df.toPandas()
    assert (metrics.rmse < 0.9 * metrics.baseline_rmse).all()
    assert metrics.is_best.equals(
        metrics.max_depth == metrics.groupby("max_depth").rmse.mean().idxmin()
    )


def test_cross_validation_rmse_matches_tree_fitted_at_each_depth(spark, odd_dir):
    sales_df = houses.filter_usable_sales(read_table(spark, odd_dir, "real_estate"))
    in_fold = F.pmod("sale_no", F.lit(3)) == 1
    expected = []
    for depth in (2, 5, 8):
        predictions_df = houses.fit_price_tree(sales_df.where(~in_fold), depth).predict(
            sales_df.where(in_fold)
        )
        expected.append(
            (
                depth,
                rms(np.diff(collect_rows(predictions_df.select("prediction", LABEL)))),
            )
        )
    fold_metrics_df = houses.cross_validate(sales_df).where("fold = 1")
    assert_rows(fold_metrics_df.select("max_depth", "rmse"), expected)


def test_linear_fit_matches_least_squares_solution(spark, data_dir):
    sales = read_finite_sales(data_dir)
    design_matrix = np.column_stack([np.ones(len(sales)), sales[list(FEATURES)]])
    coefficients, *_ = np.linalg.lstsq(design_matrix, sales[LABEL])
    fit_stats = len(sales), rms(design_matrix @ coefficients - sales[LABEL])
    correlations = [None, *(float(sales[name].corr(sales[LABEL])) for name in FEATURES)]
    terms = zip(["intercept", *FEATURES], coefficients.tolist(), correlations)
    assert_rows(
        houses.house_linear_fit(spark, data_dir),
        [(*term, *fit_stats) for term in terms],
    )


@pytest.mark.parametrize(
    "features",
    [
        [(n, 0.1, n * n) for n in range(9)],
        [(n, 0.1 * n + 0.7 * n * n + 5, n * n) for n in range(9)],
        [(1, 2, 3), (2, 1, 7), (5, 5, 1)],
    ],
    ids=["constant", "dependent", "too few"],
)
def test_linear_fit_returns_no_rows_when_rank_deficient(spark, tmp_path, features):
    sales = [(n, 0, *row, 0, 0, n % 4) for n, row in enumerate(features)]
    write_table(tmp_path, "real_estate", sales)
    assert_rows(houses.house_linear_fit(spark, str(tmp_path)), [])


def test_stream_scores_every_sale_with_finite_features(spark, data_dir):
    result = index_by_sale_no(house_price_scoring_stream(spark, data_dir))
    assert result.index.equals(read_finite_sales(data_dir, FEATURES).index)
    assert result.label.dropna().equals(read_finite_sales(data_dir)[LABEL])
    leaf_means = result.groupby("prediction").label.mean()
    assert len(leaf_means) <= 32 and np.allclose(leaf_means, leaf_means.index)
    assert rms(result.prediction - result.label) < 0.7 * result.label.std()


@pytest.mark.parametrize(
    "report",
    [
        houses.predict_house_prices,
        houses.house_tree_nodes,
        houses.house_price_metrics,
        houses.house_linear_fit,
        house_price_scoring_stream,
    ],
    ids=lambda report: report.__name__,
)
def test_reports_return_no_rows_for_empty_input(spark, empty_dir, report):
    assert_rows(report(spark, empty_dir), [])


def test_error_metrics_are_null_when_train_or_test_split_is_empty(spark, tmp_path):
    write_table(
        tmp_path, "real_estate", [(6 * n, 0, n, n, n, 0, 0, n) for n in range(4)]
    )
    assert_rows(houses.house_price_metrics(spark, str(tmp_path)), [])
    expected = [
        (d, f, 4 * (f == 0), None, None, d == 2) for d in (2, 5, 8) for f in range(3)
    ]
    assert_rows(houses.house_tree_cross_validation(spark, str(tmp_path)), expected)


def test_errors_by_area_reveal_spatial_bias(spark, tmp_path):
    # All sales have identical features, so the tree always predicts the training mean of 20.
    train_sales = [(0.005, 0.005, 10.0), (0.015, 0.005, 30.0)]
    test_sales = [(0.001, 0.009, 12.0), (0.009, 0.001, 14.0), (0.015, -0.005, 29.0)]
    test_sales += [(None, 0.005, 21.0), (np.nan, np.inf, 19.0), (0.005, 0.005, None)]
    rows = [
        (n, 2022.0, 5.0, 100.0, 3, *sale)
        for n, sale in enumerate(train_sales + test_sales)
    ]
    sales_df = spark.read.parquet(write_table(tmp_path, "real_estate", rows))
    expected = [
        (0.0, 0.0, 2, 13.0, 7.0, 50**0.5),
        (0.01, -0.01, 1, 29.0, -9.0, 9.0),
        (None, None, 2, 20.0, 0.0, 1.0),
    ]
    assert_rows(houses.compute_errors_by_area(sales_df, F.col("sale_no") < 2), expected)
