"""Tests that the comparable sales search stays exact and efficient on spatially dense data."""

import random

import pytest

from tallyworks.plans import comparables
from tallyworks.plans.comparables_sql import HOUSE_COMPARABLE_SALES
from tallyworks.session import session_settings
from tests.odd_tables import NAN, write_table
from tests.support import NO_BROADCASTS, assert_matches_sql, assert_rows, plan_of


def write_sales(data_dir, sales):
    """Write synthetic sales from (sale number, date, latitude, longitude, price) tuples."""
    write_table(
        data_dir,
        "real_estate",
        [(*sale[:2], 5.0, 100.0, 3, *sale[2:]) for sale in sales],
    )


def test_candidate_pairs_per_sale_are_bounded_in_dense_area(
    spark, monkeypatch, tmp_path
):
    # Synthetic sales: all but one are within a two-metre square, and some have -0.0 coordinates.
    rng = random.Random(3)
    locations = [(rng.uniform(0, 2e-5), rng.uniform(0, 2e-5)) for _ in range(1500)]
    locations = [(0.0, -0.0), (-0.0, 0.0)] * 20 + [(0.001, 0.001), *locations]
    sales = [
        (n, 2021 + rng.randrange(12) / 12, 5.0, 100.0, 3, *coords, float(n % 50))
        for n, coords in enumerate(locations)
    ]
    write_table(tmp_path, "real_estate", sales)
    pair_counts = []
    within_reach = comparables._within_reach

    def within_reach_spy(*args):
        pairs_df = within_reach(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(comparables, "_within_reach", within_reach_spy)
    monkeypatch.setattr(comparables, "SPOTS_PER_TASK", 100)
    actual_df = comparables.house_comparable_sales(spark, str(tmp_path))
    assert_matches_sql(actual_df, tmp_path, HOUSE_COMPARABLE_SALES)
    assert sum(pair_counts) < 100 * len(sales)


def test_join_inputs_are_shuffled_once_and_output_is_not_reshuffled(
    spark, monkeypatch, tmp_path
):
    write_sales(tmp_path, [(n, 2020.0 + n, 10 + n * 1e-6, 20.0, 1.0) for n in range(8)])
    plans, materialize = {}, comparables.materialize

    def materialize_spy(df, label):
        plans[label] = plan_of(df)
        return materialize(df, label)

    monkeypatch.setattr(comparables, "materialize", materialize_spy)
    comparables.house_comparable_sales(spark, str(tmp_path))
    post_join_plan, pre_join_plan = plans["comparables"].split("SortMergeJoin")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan
    assert pre_join_plan.count("- Exchange") == 2


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["broadcasts", "no broadcasts"]
)
@pytest.mark.parametrize(
    "latitudes", [(-0.004, 0.004), (89.995, 90)], ids=["date line", "pole"]
)
def test_sales_match_across_tile_boundaries_without_duplicates(
    spark, tmp_path, latitudes, settings
):
    rng = random.Random(5)
    min_abs_longitude = 179.996 if latitudes[0] < 0 else 0
    locations = [
        (
            rng.uniform(*latitudes),
            rng.choice([-1, 1]) * rng.uniform(min_abs_longitude, 180),
        )
        for _ in range(1000)
    ]
    write_sales(
        tmp_path,
        [
            (n, 2020.0 + n % 7, *coords, n % 50 + 0.5)
            for n, coords in enumerate(locations)
        ],
    )
    with session_settings(spark, settings):
        actual_df = comparables.house_comparable_sales(spark, str(tmp_path))
        assert_matches_sql(actual_df, tmp_path, HOUSE_COMPARABLE_SALES)


def test_preserves_sales_with_duplicate_ids_null_ids_or_missing_prices(spark, tmp_path):
    base_coords = (10.0, 20.0)
    nearby_coords = (10.0001, 20.0)
    sales = [
        (1, 2019.0, *base_coords, None),
        *[(2, 2020.0, *base_coords, 10.0)] * 2,
        (3, 2021.0, *base_coords, NAN),
        (4, 2021.0, *base_coords, 40.0),
        (None, 2022.0, *nearby_coords, None),
        (4, 2023.0, *nearby_coords, 7.0),
        (5, None, *base_coords, 1.0),
        (6, 2018.0, None, 20.0, 1.0),
    ]
    write_sales(tmp_path, sales)
    assert_rows(
        comparables.house_comparable_sales(spark, str(tmp_path)).drop("reach_m"),
        [
            (1, [], None, None),
            *[(2, [], None, 10.0)] * 2,
            (3, [2, 2], 10.0, None),
            (4, [2, 2], 10.0, 40.0),
            (None, [2, 2, 4], 20.0, None),
            (4, [2, 2, 4], 20.0, 7.0),
        ],
    )
