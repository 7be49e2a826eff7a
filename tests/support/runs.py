"""Parametrization helpers for the ``run`` fixture."""

from collections.abc import Callable

import pytest

DATASETS = ("sample", "awkward", "empty")


def parametrize_job_runs(job: Callable, *datasets: str):
    """Parametrize a test with one completed ``run`` of the job per dataset (all by default)."""
    datasets = datasets or DATASETS
    return pytest.mark.parametrize(
        "run", [(job, d) for d in datasets], ids=datasets, indirect=True
    )
