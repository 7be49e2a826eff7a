"""DuckDB SQL equivalents of the banking jobs, over views named after the tables."""

BUSY_RUNS = """
WITH busy AS (
    SELECT ts::DATE AS day, count(*) AS txn_count
    FROM txns WHERE ts IS NOT NULL GROUP BY ALL HAVING count(*) >= 60
), starts AS (SELECT day AS min_date FROM busy WHERE day - 1 NOT IN (SELECT day FROM busy))
SELECT min_date, max(day) AS max_date, count(*)::INT AS days, sum(txn_count)::BIGINT AS txn_count
FROM busy ASOF JOIN starts ON day >= min_date GROUP BY ALL
"""

BUSY_DAY_INTERVALS = f"""
SELECT days, min_date, max_date FROM ({BUSY_RUNS}) ORDER BY days DESC, min_date
"""

LATEST_DOCUMENT_AND_TRANSACTION = """
SELECT client_id, doc_id, doc_number, doc_serial, doc_date, txn_id, amount, txn_type, ts
FROM id_docs d JOIN txns t USING (client_id)
WHERE doc_type = 'P'
  AND doc_date = (SELECT max(doc_date) FROM id_docs
                  WHERE client_id = d.client_id AND doc_type = 'P')
  AND ts = (SELECT max(ts) FROM txns WHERE client_id = t.client_id)
"""

TXN_DOCUMENT_ASOF = """
SELECT txn_id, t.client_id, ts, doc_id, doc_number, doc_serial, doc_date
FROM txns t
LEFT JOIN id_docs d ON d.client_id = t.client_id AND doc_type = 'P' AND doc_date <= ts::DATE
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY doc_date DESC, doc_id DESC) = 1
"""

DAILY_COMMISSION_SUM = """
SELECT ts::DATE AS txn_date, day(ts)::INT AS day_of_month, sum(amount) AS total
FROM txns WHERE txn_type = 'C' AND ts::DATE BETWEEN '2012-04-20' AND '2012-04-25' GROUP BY ALL
"""

CLIENT_ACTIVE_DAY_RUNS = """
WITH dated AS (
    SELECT *, ts::DATE AS day,
           day - dense_rank() OVER (PARTITION BY client_id ORDER BY ts::DATE)::INT AS run
    FROM txns WHERE client_id IS NOT NULL AND ts IS NOT NULL
)
SELECT client_id, min(day) AS min_date, max(day) AS max_date, count(DISTINCT day)::INT AS days,
       count(*) AS txn_count, coalesce(sum(amount) FILTER (txn_type = 'C'), 0) AS commission
FROM dated GROUP BY client_id, run
"""

CLIENT_STATEMENTS = """
SELECT txn_id, client_id, ts, currency, amount,
       sum(coalesce(amount, 0)) OVER (PARTITION BY client_id, currency ORDER BY ts, txn_id)
           AS running_total
FROM txns WHERE client_id IS NOT NULL AND ts IS NOT NULL
"""
