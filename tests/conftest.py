import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from inspect import signature
from pathlib import Path

import pytest

from ledgerwood.session import build_session
from ledgerwood.sources.store import Store
from tests.support.awkward import generate_edge_case_tables
from tests.support.stops import stoppable_commits
from tests.support.tables import Rows, collect_rows, write_tables


def pytest_addoption(parser):
    parser.addoption("--seed", type=int, default=1, help="seed of the awkward tables")


def pytest_collection_modifyitems(items):
    """Schedule tests that wait on a background job last, so other tests run in the meantime."""
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tuned_spark(spark):
    """Return a factory for sessions with custom SQL settings, leaving the shared session unchanged."""

    def create_session(settings: dict[str, str]):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def datasets(request, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to the directories of the sample, generated edge-case and empty tables."""
    edge_case_tables = generate_edge_case_tables(request.config.getoption("--seed", 1))
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"),
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@dataclass(frozen=True)
class JobRun:
    """The input directory, result rows and output store of a completed job."""

    data_dir: str
    rows: Rows
    store: Store


@pytest.fixture(scope="session", autouse=True)
def started_runs(request, spark, datasets, tmp_path_factory):
    """Submit the jobs the selected tests need. Small jobs mostly wait, so they run concurrently."""

    def run_job(job: Callable, data_dir: str, out_dir: Path) -> JobRun:
        output_args = {"out_dir": str(out_dir), "database": out_dir.name}
        kwargs = {
            name: output_args[name]
            for name in output_args.keys() & signature(job).parameters
        }
        rows = collect_rows(job(spark.newSession(), data_dir, **kwargs))
        return JobRun(data_dir, rows, Store(spark, out_dir))

    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    required_runs = dict.fromkeys(
        spec.params["run"] for spec in callspecs if spec and "run" in spec.params
    )
    with stoppable_commits(), ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            (job, name): pool.submit(
                run_job, job, datasets[name], tmp_path_factory.mktemp("out")
            )
            for job, name in required_runs
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> JobRun:
    """Wait for and return the run for the job and dataset parametrized by ``support.runs``."""
    return started_runs[request.param].result()
