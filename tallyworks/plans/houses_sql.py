"""DuckDB reference query for the feature report in :mod:`tallyworks.plans.houses`."""

HOUSE_FEATURES = """
SELECT *, CASE WHEN features IS NULL THEN 'bad_features'
    WHEN label IS NULL THEN 'unpriced' ELSE 'ok' END AS verdict
FROM (
    SELECT sale_no,
        CASE WHEN isfinite(house_age) AND isfinite(distance_to_mrt) AND convenience_stores NOTNULL
            THEN [house_age, distance_to_mrt, convenience_stores] END AS features,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS label
    FROM real_estate
)
"""
