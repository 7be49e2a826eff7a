"""Expected results of the sales jobs, as DuckDB SQL over views named after the tables."""

_ORDERS_JOIN = "purchases JOIN persons ON person_id = customer_id"
_PERSON_NAME = "concat(surname, ' ', first_name)"

FIRM_CLIENT_NAME_COUNT = """
SELECT count(DISTINCT first_name) AS name_count FROM persons WHERE firm_id IS NOT NULL
"""

GREETING_COUNTS = """
SELECT '02-23' AS holiday, count(*) AS messages FROM persons WHERE gender = 'M'
UNION ALL SELECT '03-08', count(*) FROM persons WHERE gender = 'F'
"""

CLIENT_ORDER_LIST = f"""
SELECT {_PERSON_NAME} AS person, if(firm_id IS NULL, NULL, firm_name) AS firm_name, ord_time,
       sum(amount) AS sum_order
FROM {_ORDERS_JOIN} GROUP BY 1, 2, 3 ORDER BY 1, 2 NULLS LAST, 3
"""

BIRTHDAY_DISCOUNT_TOTAL = f"""
SELECT sum(amount) * 0.1 AS discount_total, count(*) AS order_count
FROM {_ORDERS_JOIN}
WHERE year(ord_time) = 2021 AND month(ord_time) = month(birthday) AND day(ord_time) = day(birthday)
"""

FIRMS_OVER_THRESHOLD = f"""
SELECT firm_name, firm_address, sum(amount) AS total
FROM {_ORDERS_JOIN} WHERE year(ord_time) = 2021 AND firm_id IS NOT NULL
GROUP BY ALL HAVING total > 1000000
"""

TOP_INDIVIDUAL_BUYERS = f"""
WITH buyers AS (
    SELECT person_id, {_PERSON_NAME} AS person, sum(amount) AS total
    FROM {_ORDERS_JOIN} WHERE year(ord_time) = 2021 AND firm_id IS NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY total DESC, person, person_id)::INT AS place, *
FROM buyers QUALIFY place <= 3
"""

TOP_BUYERS = f"""
WITH firms AS (SELECT firm_id, min(firm_name) AS name FROM persons GROUP BY ALL),
buyers AS (
    SELECT if(firm_id IS NULL, 'person', 'firm') AS buyer_kind,
           coalesce(firm_id, person_id) AS buyer_id,
           if(firm_id IS NULL, {_PERSON_NAME}, firms.name) AS buyer_name, sum(amount) AS total
    FROM {_ORDERS_JOIN} LEFT JOIN firms USING (firm_id)
    WHERE year(ord_time) = 2021 AND month(ord_time) = 12 GROUP BY ALL
)
SELECT row_number() OVER (
    ORDER BY total DESC, buyer_name NULLS LAST, buyer_kind, buyer_id)::INT AS place, *
FROM buyers QUALIFY place <= 3
"""
