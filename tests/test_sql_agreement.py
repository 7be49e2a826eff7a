"""Every job with a reference SQL query returns the same rows as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ledgerwood.cli import discover_jobs
from ledgerwood.plans import banking_sql
from tests.support.runs import DATASETS
from tests.support.tables import assert_same_rows, run_sql

ORDERED_JOBS = {
    "books_under_price",
    "busy_day_intervals",
    "client_order_list",
    "living_author_genre_counts",
    "loans_by_title",
    "priciest_books_by_author_genre",
}

STATEMENTS = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
} | {"sink_clustered": banking_sql.CLIENT_STATEMENTS}

CASES = [
    pytest.param(name, (discover_jobs()[name], dataset), id=f"{name}-{dataset}")
    for name, statement in STATEMENTS.items()
    for dataset in DATASETS
    if statement
]


@pytest.mark.parametrize(("name", "run"), CASES, indirect=["run"])
def test_job_matches_reference_sql(name, run):
    assert_same_rows(
        run.rows, run_sql(run.data_dir, STATEMENTS[name]), ordered=name in ORDERED_JOBS
    )
