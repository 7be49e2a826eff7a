"""DuckDB reference queries for the lending jobs, run on views named after the tables."""

BOOKS_UNDER_PRICE = """
SELECT DISTINCT title FROM books WHERE cost < 100000 ORDER BY title NULLS FIRST
"""

LIVING_AUTHOR_GENRE_COUNTS = """
SELECT full_name AS author_name, count(*) AS book_count
FROM books JOIN persons ON person_id = author_id
WHERE genre = 'Детективы' AND death_date IS NULL
GROUP BY ALL ORDER BY book_count DESC, author_name
"""

PRICIEST_BOOKS_BY_AUTHOR_GENRE = """
SELECT DISTINCT genre, full_name AS author_name, title, cost
FROM books JOIN persons ON person_id = author_id
WHERE genre IS NOT NULL
QUALIFY cost = max(cost) OVER (PARTITION BY genre, full_name)
ORDER BY genre, author_name, title NULLS FIRST
"""

LOANS_BY_TITLE = """
SELECT genre, title, count(title) AS loan_count
FROM loans JOIN books USING (book_id) WHERE genre IS NOT NULL
GROUP BY ALL ORDER BY genre, title NULLS FIRST
"""

LOANS_BY_GENRE = """
SELECT genre, count(*) AS loan_count, count(DISTINCT book_id) AS distinct_books
FROM loans JOIN books USING (book_id) WHERE genre IS NOT NULL GROUP BY ALL
"""

SECTIONS_UNLIMITED = """
SELECT section_id, max(section_name) AS section_name
FROM books WHERE section_id IS NOT NULL GROUP BY ALL HAVING count(max_count) = 0
"""

SECTIONS_WITH_FREE_SLOTS = """
WITH sections AS (
    SELECT section_id, max(section_name) AS section_name, max(max_count) AS max_count,
           count(*) FILTER (
               NOT EXISTS (FROM loans WHERE book_id = b.book_id AND return_date IS NULL)
           ) AS on_shelf
    FROM books b WHERE section_id IS NOT NULL GROUP BY section_id
)
SELECT *, max_count - on_shelf AS free_slots
FROM sections WHERE max_count IS NULL OR max_count > on_shelf
"""

LOANS_OUTSTANDING_DAILY = """
WITH stock AS (
    SELECT genre, count(*) AS owned, DATE '2019-01-01' + unnest(range(1096))::INT AS stock_date
    FROM books WHERE genre IS NOT NULL GROUP BY genre
), lent AS (SELECT genre, loans.* FROM loans JOIN books USING (book_id))
SELECT s.genre, stock_date, count(DISTINCT book_id) AS books_out, owned - books_out AS books_in
FROM stock s LEFT JOIN lent l ON l.genre = s.genre AND loan_date <= stock_date
 AND coalesce(return_date, DATE 'infinity') > stock_date
GROUP BY s.genre, stock_date, owned
"""
