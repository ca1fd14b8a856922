"""DuckDB reference query for the report in :mod:`tallyworks.plans.comparables`."""

HOUSE_COMPARABLE_SALES = """
WITH located AS (
    SELECT sale_no, transaction_date, radians(latitude) AS north, radians(longitude) AS east,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS label
    FROM real_estate
    WHERE isfinite(transaction_date) AND abs(latitude) <= 90 AND abs(longitude) <= 180
), nearest AS (
    SELECT own.sale_no, other.sale_no AS other_no, other.label AS price,
        2 * 6371000 * asin(sqrt(least(1, sin((own.north - other.north) / 2) ^ 2
            + cos(own.north) * cos(other.north) * sin((own.east - other.east) / 2) ^ 2))) AS metres,
        row_number() OVER (PARTITION BY own.sale_no ORDER BY round(metres, 3), other_no) AS place
    FROM located own JOIN located other ON other.transaction_date < own.transaction_date
    WHERE other.label IS NOT NULL QUALIFY place <= 5
)
SELECT sale_no, coalesce(comparables, []) AS comparables, reach_m, estimate, label
FROM located LEFT JOIN (
    SELECT sale_no, list(other_no ORDER BY place) AS comparables,
        arg_max(metres, place) AS reach_m, avg(price) AS estimate
    FROM nearest GROUP BY sale_no
) USING (sale_no)
"""
