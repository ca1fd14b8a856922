"""DuckDB reference queries for the reports in :mod:`tallyworks.plans.spend`."""

from tallyworks.sources.feeds_sql import PLAIN_FIELDS, QUOTED_FIELDS, order_records_sql

CUSTOMER_TOTALS = """
SELECT cust_id, count(*) AS order_count,
    sum(round(amount_spent::DOUBLE * 100)::BIGINT)::BIGINT AS total_cents
FROM customer_orders WHERE cust_id IS NOT NULL AND isfinite(amount_spent)
GROUP BY cust_id
"""


def _line_totals_sql(fields_sql: str) -> str:
    return f"""(
        SELECT cust_id, count(*) AS order_count, sum(round(amount * 100))::BIGINT AS total_cents
        FROM {order_records_sql(fields_sql)} WHERE cust_id IS NOT NULL AND amount IS NOT NULL
        GROUP BY cust_id
    )"""


SPEND_FROM_TEXT_LINES = f"""
SELECT cust_id, sum(amount)::VARCHAR::DOUBLE AS total_spent
FROM {order_records_sql(PLAIN_FIELDS)} WHERE cust_id IS NOT NULL AND amount IS NOT NULL
GROUP BY cust_id ORDER BY total_spent, cust_id
"""

SPEND_BY_CUSTOMER = f"""
SELECT cust_id, round(sum(amount), 2)::DOUBLE AS total_spent
FROM {order_records_sql(QUOTED_FIELDS)}
GROUP BY cust_id ORDER BY total_spent NULLS FIRST, cust_id NULLS FIRST
"""

SPEND_TOTALS_MERGE = f"""
SELECT cust_id, coalesce(old.total_cents, 0) AS old_cents,
    coalesce(added.total_cents, 0) AS added_cents, old_cents + added_cents AS total_cents,
    coalesce(old.order_count, 0) + coalesce(added.order_count, 0) AS order_count
FROM ({CUSTOMER_TOTALS}) old FULL JOIN {_line_totals_sql(PLAIN_FIELDS)} added USING (cust_id)
"""

SPEND_RANKING = f"""
SELECT cust_id, total_cents, row_number() OVER ranking AS place,
    (sum(total_cents) OVER ranking)::BIGINT AS running_cents,
    running_cents / nullif(sum(total_cents) OVER (), 0) AS running_share
FROM ({CUSTOMER_TOTALS})
WINDOW ranking AS (ORDER BY total_cents DESC, cust_id)
"""

SPEND_BY_AGE = f"""
SELECT age, count(*) AS buyers, sum(t.order_count)::BIGINT AS order_count,
    sum(t.total_cents)::BIGINT AS total_cents, sum(t.total_cents) / count(*) AS cents_per_buyer
FROM ({CUSTOMER_TOTALS}) t LEFT JOIN people ON user_id = cust_id
GROUP BY age
"""

SPEND_RECONCILIATION = f"""
SELECT cust_id,
    coalesce(p.order_count, 0) AS plain_orders, coalesce(p.total_cents, 0) AS plain_cents,
    coalesce(q.order_count, 0) AS quoted_orders, coalesce(q.total_cents, 0) AS quoted_cents
FROM {_line_totals_sql(PLAIN_FIELDS)} p FULL JOIN {_line_totals_sql(QUOTED_FIELDS)} q USING (cust_id)
WHERE plain_orders <> quoted_orders OR plain_cents <> quoted_cents
"""

CO_PURCHASED_ITEMS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (SELECT DISTINCT cust_id, item_id FROM customer_orders)
    WHERE cust_id IS NOT NULL AND item_id IS NOT NULL
),
pairs AS (
    SELECT a.item_id, b.item_id AS other_id, count(*) AS shared_buyers,
        count(*) / sqrt(max(a.buyers) * max(b.buyers)) AS score
    FROM bought a JOIN bought b ON a.cust_id = b.cust_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id HAVING count(*) >= 3
)
SELECT item_id,
    (row_number() OVER (
        PARTITION BY item_id ORDER BY round(score, 9) DESC, other_id
    ))::INT AS place,
    other_id, shared_buyers, score
FROM pairs QUALIFY place <= 10
"""
