"""Reports on a lending library's catalogue, loans and shelves. A book is one physical copy."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ledgerwood.functions.dates import Period, explode_date_range
from ledgerwood.functions.money import coalesce_zero
from ledgerwood.operators.joins import skew_join


def _with_author_name(df: DataFrame, persons: DataFrame) -> DataFrame:
    authors = persons.selectExpr("person_id AS author_id", "full_name AS author_name")
    return skew_join(df, authors, "author_id")


def _count_loans_per_book(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Join books that have a genre to their pre-aggregated ``loans`` count."""
    loan_counts = loans.groupBy("book_id").agg(count("*").alias("loans"))
    return books.filter("genre IS NOT NULL").join(loan_counts, "book_id")


def _aggregate_sections(books: DataFrame, *measures: Column) -> DataFrame:
    per_section = books.filter("section_id IS NOT NULL").groupBy("section_id")
    attributes = [F.max(name).alias(name) for name in ("section_name", "max_count")]
    return per_section.agg(*attributes, *measures)


def books_under_price(books: DataFrame, limit: Decimal | int) -> DataFrame:
    """Return the sorted, distinct titles with a copy that costs strictly less than ``limit``."""
    return books.filter(col("cost") < limit).select("title").distinct().orderBy("title")


def count_books_by_living_author(
    books: DataFrame, persons: DataFrame, genre: str | Column
) -> DataFrame:
    """Count copies per living author's name, in descending order of count.

    ``genre`` is either a genre name or a filter condition on ``books``.
    """
    filtered_books = books.filter(
        col("genre") == genre if isinstance(genre, str) else genre
    )
    return (
        _with_author_name(
            filtered_books.groupBy("author_id").count(),
            persons.filter("death_date IS NULL"),
        )
        .groupBy("author_name")
        .agg(F.sum("count").alias("book_count"))
        .orderBy(desc("book_count"), "author_name")
    )


def get_most_expensive_books(books: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the most expensive titles per genre and author name, including ties."""
    priced_books = books.filter("genre IS NOT NULL AND cost IS NOT NULL")
    titles = _with_author_name(priced_books, persons).select(
        "genre", "author_name", "title", "cost"
    )
    titles = titles.distinct()
    max_costs = titles.groupBy("genre", "author_name").agg(F.max("cost").alias("cost"))
    return (
        skew_join(titles, max_costs, ["genre", "author_name", "cost"], "left_semi")
        .select(*titles.columns)
        .orderBy("genre", "author_name", "title")
    )


def loans_by_title(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Count loans per genre and title. Null titles are listed with a count of zero."""
    loan_count = when(isnotnull("title"), col("loans")).otherwise(0)
    per_title = _count_loans_per_book(books, loans).groupBy("genre", "title")
    return per_title.agg(F.sum(loan_count).alias("loan_count")).orderBy(
        "genre", "title"
    )


def loans_by_genre(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Count loans and distinct books lent per genre."""
    per_genre = _count_loans_per_book(books, loans).groupBy("genre")
    return per_genre.agg(
        F.sum("loans").alias("loan_count"), count("*").alias("distinct_books")
    )


def sections_unlimited(books: DataFrame) -> DataFrame:
    """Return the shelf sections that have no capacity limit."""
    return _aggregate_sections(books).filter("max_count IS NULL").drop("max_count")


def sections_with_free_slots(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the sections that currently have free capacity. Books on loan do not occupy a slot."""
    on_loan = (
        loans.filter("return_date IS NULL")
        .selectExpr("book_id", "true AS is_out")
        .distinct()
    )
    on_shelf = count_if(isnull("is_out")).alias("on_shelf")
    return (
        _aggregate_sections(books.join(on_loan, "book_id", "left"), on_shelf)
        .withColumn("free_slots", col("max_count") - col("on_shelf"))
        .filter("max_count IS NULL OR free_slots > 0")
    )


def _get_loan_intervals(loans: DataFrame, period: Period) -> DataFrame:
    """Return each book's non-overlapping loan intervals ``[gone, back)``, clipped to the period."""
    period_end = lit(period.last + timedelta(days=1))
    intervals = loans.filter("book_id IS NOT NULL AND loan_date IS NOT NULL").select(
        "book_id",
        greatest("loan_date", lit(period.first)).alias("gone"),
        least("return_date", period_end).alias("back"),
    )
    # Deduplicate to at most one row per book and day, however often a loan is repeated.
    daily = (
        intervals.filter("gone < back")
        .groupBy("book_id", "gone")
        .agg(F.max("back").alias("back"))
    )
    book_window = Window.partitionBy("book_id").orderBy("gone")
    preceding_window = book_window.rowsBetween(Window.unboundedPreceding, -1)
    trimmed = daily.withColumn(
        "gone", greatest("gone", F.max("back").over(preceding_window))
    )
    return trimmed.filter("gone < back")


def count_daily_outstanding_loans(
    books: DataFrame, loans: DataFrame, period: Period
) -> DataFrame:
    """Count the books on loan and in stock per genre at the end of each day of ``period``."""
    books = books.filter("genre IS NOT NULL")
    deltas = (
        _get_loan_intervals(loans, period)
        .join(books, "book_id")
        .selectExpr("genre", "stack(2, gone, 1, back, -1) AS (stock_date, change)")
        .groupBy("genre", "stock_date")
        .agg(F.sum("change").alias("change"))
    )
    date_spine = explode_date_range(lit(period.first), lit(period.last))
    outstanding = coalesce_zero(
        F.sum("change").over(Window.partitionBy("genre").orderBy("stock_date"))
    )
    return (
        books.groupBy("genre")
        .count()
        .withColumn("stock_date", date_spine)
        .join(deltas, ["genre", "stock_date"], "left")
        .withColumn("books_out", outstanding)
        .selectExpr("genre", "stock_date", "books_out", "count - books_out AS books_in")
    )
