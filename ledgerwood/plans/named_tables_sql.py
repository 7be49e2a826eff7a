"""DuckDB reference queries for the catalog reports, run on views named after the tables."""

CATALOG_CLIENT_TURNOVER = """
SELECT client_id, surname, currency, txn_type, count(*) AS txn_count, sum(amount) AS total,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM txns LEFT JOIN persons ON person_id = client_id
WHERE client_id IS NOT NULL AND ts::DATE BETWEEN DATE '2012-04-20' AND DATE '2012-04-25'
GROUP BY ALL
"""
