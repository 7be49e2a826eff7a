"""Expected final state of each streaming job, as DuckDB SQL over the stored tables."""

from ledgerwood.plans.banking_sql import BUSY_RUNS
from ledgerwood.plans.outliers_sql import IS_OUTLIER
from ledgerwood.plans.portfolio_sql import VALID_TRADE, build_lifo_ctes

STREAM_TRADE_INGEST = f"""
SELECT DISTINCT * FROM trades SEMI JOIN instruments USING (instrument_id) WHERE {VALID_TRADE}
"""

STREAM_POSITION_LIFO = f"""
WITH {build_lifo_ctes("infinity")}
SELECT instrument_id, count(*) AS trade_count, p.qty, avg_cost, realized
FROM positions p JOIN ledger USING (instrument_id) GROUP BY ALL
"""

STREAM_DAILY_COMMISSION = """
SELECT ts::DATE AS txn_date, count(*) AS txn_count, sum(amount) AS total
FROM txns WHERE txn_type = 'C' AND ts IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_TRANSACTION = """
SELECT t.client_id, txn_id, ts, txn_type, amount, doc_id, doc_number
FROM txns t
LEFT JOIN id_docs d ON d.client_id = t.client_id AND doc_type = 'P' AND doc_date IS NOT NULL
WHERE t.client_id IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY t.client_id ORDER BY ts DESC, txn_id DESC, doc_date DESC, doc_id DESC) = 1
"""

STREAM_BUSY_DAY_INTERVALS = BUSY_RUNS

STREAM_OUTLIER_ALERTS = f"""
WITH judged AS (
    SELECT purchase_id, customer_id, amount, count(*) OVER earlier AS history_count,
           avg(amount) OVER earlier AS mean_amt, stddev_samp(amount) OVER earlier AS stddev_amt
    FROM purchases WINDOW earlier AS (
        PARTITION BY customer_id ORDER BY purchase_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
FROM judged WHERE history_count >= 10 AND {IS_OUTLIER}
"""

STREAM_FIRM_THRESHOLD = """
WITH totals AS (
    SELECT firm_id, year(ord_time)::INT AS order_year, purchase_id,
           sum(amount) OVER (PARTITION BY firm_id, year(ord_time) ORDER BY purchase_id)
               AS running_total
    FROM purchases JOIN persons ON person_id = customer_id WHERE firm_id IS NOT NULL
)
FROM totals WHERE running_total > 1000000
QUALIFY row_number() OVER (PARTITION BY firm_id, order_year ORDER BY purchase_id) = 1
"""
