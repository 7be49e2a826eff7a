"""Report edge cases with hand-calculated expected results. All test data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerwood.functions.dates import Period
from ledgerwood.operators import banking, checks, lending, sales
from ledgerwood.operators.trees import lookups
from ledgerwood.operators.trees.forest import Forest
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.tables import make_df

TICK = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def table(spark):
    def build(name: str, columns: str, *rows: tuple):
        return make_df(spark, name, [dict(zip(columns.split(), row)) for row in rows])

    return build


def listed(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def collect_sorted(df) -> list[tuple]:
    return listed(df.orderBy(*df.columns))


def april(day: int) -> datetime:
    return datetime(2012, 4, day)


def test_busy_day_threshold_is_inclusive_and_defaults_to_sixty(table):
    counts = [61, 60, 61, 59, 61]
    timestamps = [
        (april(day),) for day, count in enumerate(counts, 1) for _ in range(count)
    ]
    txns = table("txns", "ts", *timestamps, (None,))
    first, third, fifth = (april(day).date() for day in (1, 3, 5))
    assert listed(banking.busy_day_intervals(txns)) == [
        (3, first, third),
        (1, fifth, fifth),
    ]
    single_days = [(1, day, day) for day in (first, third, fifth)]
    assert listed(banking.busy_day_intervals(txns, 61)) == single_days


def test_period_covers_full_start_and_end_days(table):
    timestamps = [april(20) - TICK, april(20), april(22) - TICK, april(22)]
    fees = [(ts, "C", Decimal(2**n)) for n, ts in enumerate(timestamps)]
    extra_txns = [(april(20), "c", Decimal(16)), (april(21), "C", Decimal("-0.5"))]
    txns = table("txns", "ts txn_type amount", *fees, *extra_txns)
    sums = banking.daily_commission_sum(
        txns, Period(april(20).date(), april(21).date())
    )
    assert collect_sorted(sums.drop("txn_date")) == [(20, 2), (21, 3.5)]


def test_latest_records_keep_ties_and_asof_join_includes_issue_date(table):
    doc_rows = [(1, 1, "P"), (2, 5, "P"), (3, 5, "P"), (4, 9, "V")]
    docs = table(
        "id_docs",
        "client_id doc_id doc_date doc_type",
        *(
            (1, doc_id, april(day).date(), doc_type)
            for doc_id, day, doc_type in doc_rows
        ),
    )
    txn_rows = [
        (1, 10, april(5) - TICK),
        (1, 11, april(5)),
        (1, 12, april(5)),
        (2, 13, april(9)),
    ]
    txns = table("txns", "client_id txn_id ts", *txn_rows)
    latest = banking.get_latest_document_and_transaction(docs, txns).select(
        "doc_id", "txn_id"
    )
    assert collect_sorted(latest) == [(2, 11), (2, 12), (3, 11), (3, 12)]
    joined = banking.join_documents_asof(txns, docs).select("txn_id", "doc_id")
    assert collect_sorted(joined) == [(10, 1), (11, 3), (12, 3), (13, None)]


def test_library_reports(table):
    books = table(
        "books",
        "book_id title author_id genre cost section_id max_count",
        (1, "Dusk", 1, "crime", Decimal("99999.99"), 1, 2),
        (2, "Dusk", 1, "crime", Decimal(100_000), 1, 2),
        (3, "Noon", 1, "crime", Decimal(100_000), 2, 1),
        (4, "Dawn", 2, "crime", Decimal(5), 3, None),
        (5, "Odes", 1, "verse", None, None, None),
    )
    past = date(2020, 1, 1)
    persons = table(
        "persons", "person_id full_name death_date", (1, "Ash"), (2, "Elm", past)
    )
    loans = table(
        "loans", "book_id return_date", (1, None), (1, past), (2, past), (3, past)
    )
    assert listed(lending.books_under_price(books, 100_000)) == [("Dawn",), ("Dusk",)]
    assert listed(lending.count_books_by_living_author(books, persons, "crime")) == [
        ("Ash", 3)
    ]
    assert listed(lending.get_most_expensive_books(books, persons)) == [
        ("crime", "Ash", "Dusk", 100_000),
        ("crime", "Ash", "Noon", 100_000),
        ("crime", "Elm", "Dawn", 5),
    ]
    assert listed(lending.loans_by_title(books, loans).drop("genre")) == [
        ("Dusk", 3),
        ("Noon", 1),
    ]
    assert listed(lending.loans_by_genre(books, loans)) == [("crime", 4, 3)]
    assert listed(lending.sections_unlimited(books)) == [(3, None)]
    free_slots = lending.sections_with_free_slots(books, loans).select(
        "section_id", "free_slots"
    )
    assert collect_sorted(free_slots) == [(1, 1), (3, None)]


def test_sales_reports(table):
    persons = table(
        "persons",
        "person_id surname first_name gender birthday firm_id firm_name",
        (1, "Ash", "Kim", "F", date(2000, 2, 29), 1, "Mill"),
        (2, "Elm", "Kim", "M", date(1990, 12, 31), 1, "Mill"),
        (3, "Fir", "Lee", "M", None, 2, "Yard"),
        (4, "Oak", "Max", None, None, None, None),
    )
    purchases = table(
        "purchases",
        "customer_id amount ord_time",
        (1, Decimal(30), datetime(2020, 2, 29)),
        (1, Decimal(400_000), datetime(2021, 2, 28)),
        (1, Decimal(100_000), datetime(2021, 3, 1)),
        (2, Decimal(500_000), datetime(2022, 1, 1) - TICK),
        (3, Decimal("1000000.0001"), datetime(2021, 1, 1)),
        (4, Decimal(7), datetime(2021, 12, 1)),
        (4, Decimal(9), datetime(2022, 1, 1)),
    )
    year, rate = Period.year(2021), Decimal("0.1")
    assert listed(sales.firm_client_name_count(persons)) == [(2,)]
    genders = {gender: col("gender") == gender for gender in "FM"}
    assert collect_sorted(sales.greeting_counts(persons, genders)) == [
        ("F", 1),
        ("M", 2),
    ]
    assert listed(sales.birthday_discount_total(persons, purchases, year, rate)) == [
        (50_000, 1)
    ]
    leap_year = Period.year(2020)
    assert listed(
        sales.birthday_discount_total(persons, purchases, leap_year, rate)
    ) == [(3, 1)]
    firms = sales.firms_over_threshold(persons, purchases, 1_000_000, year)
    assert listed(firms) == [("Yard", None, Decimal("1000000.0001"))]
    assert listed(sales.top_individual_buyers(persons, purchases, year)) == [
        (1, 4, "Oak Max", 7)
    ]
    assert listed(sales.top_buyers(persons, purchases, Period.month(2021, 12))) == [
        (1, "firm", 1, "Mill", 500_000),
        (2, "person", 4, "Oak Max", 7),
    ]
    last_order = listed(sales.client_order_list(persons, purchases))[-1]
    assert last_order == ("Oak Max", None, datetime(2022, 1, 1), 9)


def test_integrity_checks(table):
    books = table(
        "books",
        "book_id title author_id cost",
        (1, "äöü", 7, Decimal(100)),
        (2, "four", 7, Decimal("-100.01")),
        (2, None, 8, None),
        (None, None, None, None),
        (3, "äöü", 7, Decimal(100)),
    )
    assert collect_sorted(
        checks.find_key_violations(books, "books", ["book_id"]).drop("table_name")
    ) == [
        (None, "null_key", 1),
        ("2", "duplicate", 2),
    ]
    authors = table("persons", "person_id", (8,)).select("person_id")
    orphan_ids = checks.find_orphan_ids({"author": books.select("author_id")}, authors)
    assert listed(orphan_ids) == [("author", 7, 3)]
    constraints = {
        "title": checks.ColumnConstraint(required=True, max_length=3),
        "cost": checks.ColumnConstraint(max_magnitude=100),
    }
    domain_violations = checks.count_domain_violations(books, "books", constraints)
    assert listed(domain_violations) == [
        ("books.title", 5, 2, 3),
        ("books.cost", 5, 2, 1),
    ]
    cardinality = checks.profile_cardinality(
        books, "wrote", "author_id", "book_id", "1-M"
    )
    assert listed(cardinality) == [("wrote", "1-M", 2, 3, "M-M", False)]
    dependency_violations = checks.count_dependency_violations(
        books, "books", "author_id", ["title"]
    )
    assert listed(dependency_violations) == [("books.title", "author_id", 2, 1, 0)]
    assert listed(checks.find_duplicate_records(books, "books", "book_id")) == [
        ("books", 3, 1)
    ]


def test_activity_lookups(spark, table):
    budgets = {"1": 100, "1.1": 30, "1.1.1": 5, "1.2": 45, "2": 1}
    rows = outline(*budgets, "2", year_start=2020, year_stop=2022)
    for row in rows:
        row |= {
            "fin": Decimal(budgets[row["mer_code"]]),
            "type_fin": int(row["mer_code"] == "1"),
        }
    activities = make_df(spark, "activities", rows)
    forest = Forest(
        activities, table("activity_members", "mer_id usr_id", (2, 7), (2, None))
    )
    params = {
        "fin": Decimal(200),
        "year_start": 2022,
        "year_stop": 2023,
        "user_name": "kim",
    }
    request_rows = (
        make_request("lookup", code, **params)
        for code in ("1", "1.1", "1.1.1", "2", "3")
    )
    requests = make_df(spark, "activity_requests", assign_request_ids(*request_rows))

    def collect_results(df) -> list[tuple]:
        rows = listed(df.orderBy("request_id"))
        assert [row[1] for row in rows] == ["ok", "ok", "ok", "ambiguous", "not_found"]
        return [
            row[2:] if any(value is not None for value in row[2:]) else None
            for row in rows
        ]

    assert collect_results(lookups.locate(activities, requests)) == [
        (True, 0, None, False),
        (True, 1, 0, False),
        (True, 2, 1, True),
        (True, None, None, None),
        (False, None, None, False),
    ]
    assert collect_results(lookups.node_counts(forest, requests)) == [
        (2, 0),
        (1, 0),
        (0, 2),
        None,
        (0, 0),
    ]
    persons = table("persons", "person_id user_name", (7, "kim"))
    membership = lookups.has_member(forest, persons, requests)
    assert collect_results(membership) == [(False,), (False,), (True,), None, (False,)]
    sums = collect_results(lookups.get_related_budgets(activities, requests))
    assert sums == [(0, 75, 0), (45, 5, 100), (0, 0, 30), None, (0, 0, 0)]
    allowed = collect_results(lookups.allowed_amounts(activities, requests))
    assert allowed == [("own", 100), ("parent", 55), ("ancestor", 100), None, None]
    years = collect_results(lookups.clamp_years(activities, requests))
    assert years == [(2022, 2023), (2022, 2022), (2022, 2022), None, None]
