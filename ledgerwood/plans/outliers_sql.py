"""DuckDB reference queries for the outlier jobs, run on views named after the tables."""

# The tolerance keeps floating-point error from flagging a value exactly at the threshold.
IS_OUTLIER = "abs(amount - mean_amt) > 3 * stddev_amt * (1 + 1e-12) + 1e-8"

_CUSTOMER_STATS_CTE = """judged AS (
    SELECT *, avg(amount) OVER customer AS mean_amt, stddev_samp(amount) OVER customer AS stddev_amt
    FROM purchases WINDOW customer AS (PARTITION BY customer_id)
)"""

OUTLIER_ROWS = f"""
WITH {_CUSTOMER_STATS_CTE}
SELECT purchase_id, customer_id, amount, mean_amt, stddev_amt,
       if(amount > mean_amt, 'high', 'low') AS direction
FROM judged WHERE {IS_OUTLIER}
"""

OUTLIER_DAYS_REPORT = f"""
WITH {_CUSTOMER_STATS_CTE}
SELECT customer_id, full_name AS customer_name, ord_time::DATE AS order_date,
       min(amount) AS min_amt, max(amount) AS max_amt
FROM judged JOIN persons ON person_id = customer_id
GROUP BY 1, 2, 3 HAVING bool_or({IS_OUTLIER})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date) <= 5
"""
