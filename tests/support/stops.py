"""Fault injection for crashing a job just before or after one of its commits becomes visible."""

from collections.abc import Callable
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from ledgerwood.sources.files import FileSystem

# Maps (store root, commit number) to whether that commit becomes visible before the crash.
_commit_failpoints: dict[tuple[str, int], bool] = {}


class InjectedFailure(Exception):
    pass


@contextmanager
def stoppable_commits():
    """Enable commit failpoints for ``with_crash_and_rerun`` jobs running in any thread."""
    write_text = FileSystem.write_text

    def write_marker(file_system, path, text):
        root, folder, _ = path.rsplit("/", 2)
        visible = _commit_failpoints.pop((root, int(folder.partition("-")[0])), None)
        if visible is not False:
            write_text(file_system, path, text)
        if visible is not None:
            raise InjectedFailure("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "write_text", write_marker)
        yield


def with_crash_and_rerun(
    job: Callable, commit: int, visible: bool, **options
) -> Callable:
    """Wrap a job to crash at a commit, rerun to completion, then rerun as an expected no-op."""

    def run_scenario(spark, data_dir: str, out_dir: str):
        _commit_failpoints[out_dir, commit] = visible
        with pytest.raises(
            (InjectedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            job(spark, data_dir, out_dir=out_dir, **options)
        job(spark, data_dir, out_dir=out_dir, **options)
        return job(spark, data_dir, out_dir=out_dir, **options)

    return run_scenario


def with_crash_at_every_commit(job: Callable, num_commits: int, lost: int) -> Callable:
    """Wrap a job to crash and restart after each commit, and also just before commit ``lost``."""

    def run_scenario(spark, data_dir: str, out_dir: str):
        for commit, visible in sorted(
            [(lost, False), *((n, True) for n in range(num_commits))]
        ):
            _commit_failpoints[out_dir, commit] = visible
            with pytest.raises(InjectedFailure):
                job(spark, data_dir, out_dir=out_dir)
        return job(spark, data_dir, out_dir=out_dir)

    return run_scenario
