"""Sales jobs for clients, firms and orders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwood.functions.dates import Period
from ledgerwood.operators import sales
from ledgerwood.operators.models import segments
from ledgerwood.sources.tables import read_table, read_tables

SALES_YEAR = 2021
GIFT_THRESHOLD = Decimal(1_000_000)
# Holiday (MM-DD) -> gender code of the clients who receive a greeting.
HOLIDAYS = {"02-23": "M", "03-08": "F"}


def _read_clients_and_orders(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "persons", "purchases")


def firm_client_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct first names among employees of client firms. Returns a single row."""
    return sales.firm_client_name_count(read_table(spark, data_dir, "persons"))


def greeting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holiday greeting recipients: men on 23 February and women on 8 March.

    Returns one row per holiday. Clients with any other gender code are excluded.
    """
    recipient_filters = {
        day: col("gender") == gender for day, gender in HOLIDAYS.items()
    }
    return sales.greeting_counts(
        read_table(spark, data_dir, "persons"), recipient_filters
    )


def client_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals grouped and sorted by client name, firm and order time.

    Individual clients have a null firm and sort last among clients with the same name.
    """
    return sales.client_order_list(*_read_clients_and_orders(spark, data_dir))


def birthday_discount_total(
    spark: SparkSession,
    data_dir: str,
    year: int = SALES_YEAR,
    rate: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Estimate the cost of a birthday discount from a past year's orders. Returns a single row."""
    persons, purchases = _read_clients_and_orders(spark, data_dir)
    return sales.birthday_discount_total(persons, purchases, Period.year(year), rate)


def firms_over_threshold(
    spark: SparkSession,
    data_dir: str,
    year: int = SALES_YEAR,
    threshold: Decimal = GIFT_THRESHOLD,
) -> DataFrame:
    """Return gift-eligible firms, whose employees' total spend in ``year`` exceeds ``threshold``.

    Results are grouped by firm name and address because these identify the gift's recipient.
    """
    persons, purchases = _read_clients_and_orders(spark, data_dir)
    return sales.firms_over_threshold(persons, purchases, threshold, Period.year(year))


def top_individual_buyers(
    spark: SparkSession, data_dir: str, year: int = SALES_YEAR, places: int = 3
) -> DataFrame:
    """Return the year's top buyers by total spend among clients with no firm.

    Ties are broken by name, then ID.
    """
    persons, purchases = _read_clients_and_orders(spark, data_dir)
    return sales.top_individual_buyers(persons, purchases, Period.year(year), places)


def top_buyers(
    spark: SparkSession,
    data_dir: str,
    year: int = SALES_YEAR,
    month: int = 12,
    places: int = 3,
) -> DataFrame:
    """Return the month's top buyers by total spend, rolling employees' orders up to their firm.

    Ties are broken by buyer name, kind and ID.
    """
    persons, purchases = _read_clients_and_orders(spark, data_dir)
    return sales.top_buyers(persons, purchases, Period.month(year, month), places)


def buyer_segments(
    spark: SparkSession, data_dir: str, year: int = SALES_YEAR, count: int = 5
) -> DataFrame:
    """Cluster the year's buyers into segments for targeted offers.

    Returns one row per buyer with their recency, frequency and monetary (RFM) metrics and segment.
    """
    purchases = read_table(spark, data_dir, "purchases")
    return segments.segment_buyers(purchases, Period.year(year), count)
