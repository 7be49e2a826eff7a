"""DuckDB reference queries for the integrity jobs, run on views named after the tables."""

CHECK_PRIMARY_KEY = """
WITH key_values (table_name, key_1, key_2, has_null) AS (
    SELECT 'txns', txn_id::VARCHAR, NULL::VARCHAR, txn_id IS NULL FROM txns
    UNION ALL SELECT 'trades', trade_id::VARCHAR, NULL, trade_id IS NULL FROM trades
    UNION ALL SELECT 'persons', user_name, NULL, user_name IS NULL FROM persons
    UNION ALL SELECT 'quotes', instrument_id::VARCHAR, quote_date::VARCHAR,
                     instrument_id IS NULL OR quote_date IS NULL FROM quotes
    UNION ALL SELECT 'activities', mer_name, mer_code,
                     mer_name IS NULL OR mer_code IS NULL FROM activities
    UNION ALL SELECT 'activity_members', mer_id::VARCHAR, usr_id::VARCHAR,
                     mer_id IS NULL OR usr_id IS NULL FROM activity_members
)
SELECT table_name, key_1, key_2, if(has_null, 'null_key', 'duplicate') AS problem,
       count(*) AS row_count
FROM key_values GROUP BY table_name, key_1, key_2, has_null HAVING has_null OR count(*) > 1
"""

CHECK_FOREIGN_KEY = """
WITH uses (child_column, missing_id, target) AS (
    SELECT 'quotes.instrument_id', instrument_id, 'share' FROM quotes
    UNION ALL SELECT 'trades.instrument_id', instrument_id, 'share' FROM trades
    UNION ALL SELECT 'id_docs.client_id', client_id, 'person' FROM id_docs
    UNION ALL SELECT 'txns.client_id', client_id, 'person' FROM txns
    UNION ALL SELECT 'purchases.customer_id', customer_id, 'person' FROM purchases
    UNION ALL SELECT 'books.author_id', author_id, 'person' FROM books
    UNION ALL SELECT 'loans.subscriber_id', subscriber_id, 'person' FROM loans
    UNION ALL SELECT 'activity_members.usr_id', usr_id, 'person' FROM activity_members
    UNION ALL SELECT 'loans.book_id', book_id, 'book' FROM loans
    UNION ALL SELECT 'activity_members.mer_id', mer_id, 'activity' FROM activity_members
    UNION ALL SELECT 'activities.mer_parent', mer_parent, 'node' FROM activities
), targets (missing_id, target) AS (
    SELECT instrument_id, 'share' FROM instruments
    UNION ALL SELECT person_id, 'person' FROM persons
    UNION ALL SELECT book_id, 'book' FROM books
    UNION ALL SELECT m_id, 'activity' FROM activities
    UNION ALL SELECT mer_node, 'node' FROM activities
)
SELECT child_column, missing_id, count(*) AS row_count
FROM uses ANTI JOIN targets USING (missing_id, target)
WHERE missing_id IS NOT NULL GROUP BY ALL
"""

# Maps each monitored column to the predicate that identifies a constraint violation.
_VIOLATION_PREDICATES = {
    "persons.full_name": "full_name IS NULL OR length(full_name) > 256",
    "persons.surname": "length(surname) > 50",
    "persons.user_name": "length(user_name) > 40",
    "id_docs.doc_type": "length(doc_type) > 1",
    "id_docs.doc_number": "length(doc_number) > 50",
    "txns.currency": "length(currency) > 3",
    "activities.mer_name": "length(mer_name) > 120",
    "activities.type_fin": "type_fin NOT IN (0, 1)",
    "activities.fin": "abs(fin) > 9999.9999",
    "trades.side": "side IS NULL OR side NOT IN ('B', 'S')",
    "trades.qty": "qty IS NULL OR qty <= 0",
    "purchases.customer_id": "customer_id IS NULL",
    "purchases.amount": "amount IS NULL",
    "purchases.ord_time": "ord_time IS NULL",
}

CHECK_COLUMN_DOMAINS = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(*) FILTER ({predicate}) AS breach_count
    FROM {column.partition(".")[0]}
    """ for column, predicate in _VIOLATION_PREDICATES.items())

CHECK_CARDINALITY = """
WITH relations (relation, declared) AS (
    VALUES ('author_book', '1-M'), ('genre_book', '1-M'),
           ('section_book', '1-1'), ('subscriber_book', 'M-M')
), pairs (relation, l, r) AS (
    SELECT 'author_book', author_id::VARCHAR, book_id FROM books
    UNION SELECT 'genre_book', genre, book_id FROM books
    UNION SELECT 'section_book', section_id::VARCHAR, book_id FROM books
    UNION SELECT 'subscriber_book', subscriber_id::VARCHAR, book_id FROM loans
), partners AS (
    SELECT relation, count(*) OVER (PARTITION BY relation, r) AS lefts,
           count(*) OVER (PARTITION BY relation, l) AS rights
    FROM pairs WHERE l IS NOT NULL AND r IS NOT NULL
)
SELECT relation, declared,
       coalesce(max(lefts), 0) AS max_left, coalesce(max(rights), 0) AS max_right,
       if(max_left > 1, 'M', '1') || '-' || if(max_right > 1, 'M', '1') AS observed,
       observed LIKE replace(declared, 'M', '_') AS holds
FROM relations LEFT JOIN partners USING (relation) GROUP BY relation, declared
"""

CHECK_DEPENDENCIES = """
WITH facts (column_name, determined_by, id, fact) AS (
    SELECT 'books.section_name', 'section_id', section_id, section_name FROM books
    UNION SELECT 'books.max_count', 'section_id', section_id, max_count::VARCHAR FROM books
    UNION SELECT 'persons.firm_name', 'firm_id', firm_id, firm_name FROM persons
    UNION SELECT 'persons.firm_address', 'firm_id', firm_id, firm_address FROM persons
), versions AS (
    SELECT column_name, determined_by, id, count(fact) AS known, bool_or(fact IS NULL) AS has_null
    FROM facts WHERE id IS NOT NULL GROUP BY ALL
)
SELECT column_name, determined_by, count(*) AS key_count,
       count(*) FILTER (known > 1) AS conflicting,
       count(*) FILTER (known > 0 AND has_null) AS incomplete
FROM versions GROUP BY ALL
"""

CHECK_DOUBLE_ENTRIES = """
WITH entries (table_name, row_id, first_id) AS (
    SELECT 'id_docs', doc_id,
           min(doc_id) OVER (PARTITION BY client_id, doc_date, doc_type, doc_number, doc_serial)
    FROM id_docs
    UNION ALL
    SELECT 'txns', txn_id, min(txn_id) OVER (PARTITION BY client_id, ts, txn_type, amount, currency)
    FROM txns
    UNION ALL
    SELECT 'purchases', purchase_id,
           min(purchase_id) OVER (PARTITION BY customer_id, amount, ord_time)
    FROM purchases
    UNION ALL
    SELECT 'activity_members', mtu_id, min(mtu_id) OVER (PARTITION BY mer_id, usr_id)
    FROM activity_members
)
FROM entries WHERE row_id <> first_id
"""
