"""DuckDB reference queries for the load jobs, run on views named after the tables."""

from ledgerwood.plans.portfolio_sql import VALID_QUOTE, VALID_TRADE

PORTFOLIO_LOAD = f"""
WITH shares AS (
    SELECT instrument_id,
           CASE WHEN length(code) > 12 OR length(name) > 30 THEN 'invalid' ELSE 'loaded' END outcome
    FROM instruments
), known AS (SELECT instrument_id FROM shares WHERE outcome = 'loaded'),
judged AS (
    SELECT 'instruments' AS table_name, outcome FROM shares
    UNION ALL
    SELECT 'quotes', CASE
        WHEN ({VALID_QUOTE}) IS NOT TRUE THEN 'invalid'
        WHEN instrument_id NOT IN (FROM known) THEN 'unknown_instrument'
        WHEN row_number() OVER (PARTITION BY instrument_id, quote_date, {VALID_QUOTE}) > 1
            THEN 'duplicate'
        ELSE 'loaded' END
    FROM quotes
    UNION ALL
    SELECT 'trades', CASE
        WHEN ({VALID_TRADE}) IS NOT TRUE THEN 'invalid'
        WHEN instrument_id NOT IN (FROM known) THEN 'unknown_instrument'
        WHEN row_number() OVER (PARTITION BY trade_id) > 1 THEN 'duplicate'
        ELSE 'loaded' END
    FROM trades
)
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
"""

BANK_LEDGER_LOAD = """
WITH known AS (SELECT person_id FROM persons WHERE (length(surname) > 50) IS NOT TRUE),
judged AS (
    SELECT 'persons' AS table_name, length(surname) > 50 AS too_long,
           NULL::BIGINT AS client_id, NULL::DECIMAL(18,1) AS amount
    FROM persons
    UNION ALL
    SELECT 'id_docs', length(doc_type) > 1 OR length(doc_number) > 50 OR length(doc_serial) > 50,
           client_id, NULL
    FROM id_docs
    UNION ALL
    SELECT 'txns', length(txn_type) > 1 OR length(currency) > 3, client_id, amount FROM txns
)
SELECT table_name,
       CASE WHEN too_long THEN 'too_long'
            WHEN client_id IS NOT NULL AND client_id NOT IN (FROM known) THEN 'unknown_client'
            ELSE 'loaded' END AS outcome,
       count(*) AS row_count, sum(amount) AS amount_total
FROM judged GROUP BY 1, 2
"""

ACTIVITY_STORE_LOAD = """
WITH nodes AS (
    SELECT m_id, CASE
        WHEN length(mer_name) > 120 OR length(mer_code) > 120 OR abs(year_start) > 9999
          OR abs(year_stop) > 9999 OR abs(fin) > 9999.9999 OR type_fin NOT IN (0, 1)
        THEN 'invalid' ELSE 'loaded' END AS outcome
    FROM activities
), users AS (
    SELECT person_id, CASE WHEN length(user_name) > 40 THEN 'invalid' ELSE 'loaded' END AS outcome
    FROM persons
), judged AS (
    SELECT 'activities' AS table_name, outcome FROM nodes
    UNION ALL SELECT 'persons', outcome FROM users
    UNION ALL
    SELECT 'activity_members', CASE
        WHEN mer_id IS NOT NULL AND n.outcome IS DISTINCT FROM 'loaded'
          OR usr_id IS NOT NULL AND u.outcome IS DISTINCT FROM 'loaded'
        THEN 'dangling' ELSE 'loaded' END
    FROM activity_members
    LEFT JOIN nodes n ON m_id = mer_id LEFT JOIN users u ON person_id = usr_id
)
SELECT table_name, outcome, count(*) AS row_count FROM judged GROUP BY ALL
"""
