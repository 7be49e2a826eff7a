"""Jobs for the lending library."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwood.functions.dates import Period
from ledgerwood.operators import lending, sketches
from ledgerwood.operators.models import returns
from ledgerwood.sources.store import Store
from ledgerwood.sources.tables import read_table, read_tables

DETECTIVE_STORIES = "Детективы"


def books_under_price(
    spark: SparkSession, data_dir: str, limit: Decimal = Decimal(100_000)
) -> DataFrame:
    """List the titles below a price limit in alphabetical order.

    A title appears once if any copy of it costs strictly less than ``limit``.
    """
    return lending.books_under_price(read_table(spark, data_dir, "books"), limit)


def living_author_genre_counts(
    spark: SparkSession, data_dir: str, genre: str = DETECTIVE_STORIES
) -> DataFrame:
    """Rank living authors by the number of copies the library holds in a genre.

    Authors are grouped by name only. Those with no books in the genre are excluded.
    """
    return lending.count_books_by_living_author(
        *read_tables(spark, data_dir, "books", "persons"), genre
    )


def priciest_books_by_author_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive titles per author and genre.

    All titles tied for the highest cost are included, once each.
    """
    return lending.get_most_expensive_books(
        *read_tables(spark, data_dir, "books", "persons")
    )


def loans_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans per genre and title.

    Loans are aggregated across all copies of a title. Titles with no loans are excluded.
    """
    return lending.loans_by_title(*read_tables(spark, data_dir, "books", "loans"))


def loans_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans and distinct borrowed copies per genre."""
    return lending.loans_by_genre(*read_tables(spark, data_dir, "books", "loans"))


def sections_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shelf sections with no capacity limit.

    Sections are derived from the books table. A section is unlimited if none of its rows has a limit.
    """
    return lending.sections_unlimited(read_table(spark, data_dir, "books"))


def sections_with_free_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shelf sections that currently have free capacity.

    Returns one row per section. Books on loan do not count toward capacity, and ``free_slots`` is
    null for unlimited sections.
    """
    return lending.sections_with_free_slots(
        *read_tables(spark, data_dir, "books", "loans")
    )


def loans_outstanding_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2021, 12, 31),
) -> DataFrame:
    """Count the copies on loan per genre and day.

    A copy is on loan from its loan date (inclusive) to its return date (exclusive), and is counted
    once even if its loans overlap.
    """
    books, loans = read_tables(spark, data_dir, "books", "loans")
    return lending.count_daily_outstanding_loans(books, loans, Period(first, last))


def approx_loan_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loans per genre, monthly and overall, using approximate distinct counts.

    Loan counts are exact. Distinct book and subscriber counts are estimated to within a few
    percent.
    """
    return sketches.summarize_loans(*read_tables(spark, data_dir, "books", "loans"))


def loan_return_model(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 1, 1),
    last: date = date(2021, 11, 30),
    days: int = 30,
    out_dir: str | None = None,
) -> DataFrame:
    """Score how likely each loan in a period is to exceed ``days``, to support early reminders.

    Subscriber scores are fitted on loans whose outcome was known before the period began, and
    published as ``habits``. Returns one row per distinct loan with its score and actual outcome.
    """
    loans = returns.label_loans(read_table(spark, data_dir, "loans"), days)
    training_loans = loans.filter(col("loan_date") < first - timedelta(days=days + 1))
    commit = Store(spark, out_dir).publish(
        habits=returns.fit_subscriber_scores(training_loans)
    )
    loans_to_score = loans.filter(col("loan_date").between(first, last))
    return returns.score_loans(loans_to_score, commit.read("habits"))
