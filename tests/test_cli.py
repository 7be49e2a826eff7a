"""The CLI passes typed options to a job and prints or saves its result."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerwood.cli import discover_jobs, main
from ledgerwood.plans.loads import activity_store_load
from ledgerwood.plans.tree_changes import member_add
from ledgerwood.sources.tables import read_table
from tests.support.outlines import make_request, assign_request_ids, outline
from tests.support.runs import parametrize_job_runs
from tests.support.tables import assert_same_rows, read_rows, write_tables


def test_passes_options_to_job_and_saves_result(spark, datasets, tmp_path):
    output_path = str(tmp_path / "result")
    date_args = ["--first", "2012-04-19", "--last", "2012-04-20"]
    main(
        ["daily_commission_sum", datasets["awkward"], *date_args, "--save", output_path]
    )
    txn_dates = {row.txn_date for row in spark.read.parquet(output_path).collect()}
    assert txn_dates == {date(2012, 4, 19), date(2012, 4, 20)}


@pytest.mark.usefixtures("spark")
def test_prints_result(datasets, capsys):
    main(["greeting_counts", datasets["awkward"]])
    assert "03-08" in capsys.readouterr().out


def test_chained_jobs_share_store_without_reusing_ids(spark, tmp_path):
    store = str(tmp_path / "forest")
    raw_dir = write_tables(
        tmp_path / "raw", activities=outline("1", "1.1", "1.2", type_fin=0)
    )
    main(["activity_store_load", raw_dir, "--out-dir", store])
    ids_by_step = []
    steps = [
        ("tree_add_nodes", make_request("add_node", "1.3")),
        ("tree_delete_subtrees", make_request("delete_node", "1.3")),
        ("tree_add_nodes", make_request("add_node", "1.4")),
    ]
    for index, (job, request) in enumerate(steps):
        requests_dir = write_tables(
            tmp_path / str(index), activity_requests=assign_request_ids(request)
        )
        main([job, f"{store},{requests_dir}", "--out-dir", store])
        activities = read_table(spark, store, "activities").collect()
        ids_by_step.append(
            {row.mer_code: (row.m_id, row.mer_node) for row in activities}
        )
    initial = {"1": (0, 100), "1.1": (1, 101), "1.2": (2, 102)}
    assert ids_by_step == [
        initial | {"1.3": (3, 103)},
        initial,
        initial | {"1.4": (4, 104)},
    ]


def load_and_add_members_twice(spark, _: str, out_dir: str):
    persons = [
        {"person_id": n, "user_name": name} for n, name in enumerate(["kim", "lee"])
    ]
    members = [("kim", Decimal(10)), ("lee", Decimal(4))]
    requests = assign_request_ids(
        *(
            make_request("add_member", "1", user_name=name, fin=fin)
            for name, fin in members
        )
    )
    raw_dir = write_tables(
        Path(out_dir, "raw"),
        activities=outline("1"),
        persons=persons,
        activity_requests=requests,
    )
    activity_store_load(spark, raw_dir, out_dir)
    member_add(spark, f"{out_dir},{raw_dir}", out_dir)
    return member_add(spark, out_dir, out_dir, deferred_in=out_dir)


@parametrize_job_runs(load_and_add_members_twice, "empty")
def test_deferred_requests_are_retried_from_store(run):
    assert [(row["request_id"], row["joined_code"]) for row in run.rows] == [(1, "1.2")]
    budgets_df = run.store.read("activities").select("mer_code", "fin")
    assert dict(budgets_df.collect()) == {"1": 10, "1.1": 6, "1.2": 4}


def test_loads_extract_and_appends_batch_idempotently(spark, datasets, tmp_path):
    extract_dir = tmp_path / "extract"
    store = str(tmp_path / "store")
    main(["extract_export", datasets["awkward"], "purchases", str(extract_dir)])
    # Two deliberately corrupt rows: one with a non-numeric amount and one with a missing amount.
    bad_csv = "purchase_id,customer_id,amount,ord_time\n1,1,much,2021-01-01\n2,1,,2021-01-01\n"
    (extract_dir / "broken.csv").write_text(bad_csv)
    main(
        [
            "extract_load",
            str(extract_dir),
            "purchases",
            store,
            "--save",
            str(tmp_path / "counts"),
        ]
    )
    counts = dict(spark.read.parquet(str(tmp_path / "counts")).collect())
    assert (counts["malformed"], counts["incomplete"]) == (1, 1)
    for _ in range(2):
        main(["batch_append", datasets["sample"], "purchases", "monday", store])
    loaded, appended = (
        read_rows(datasets[name], "purchases") for name in ("awkward", "sample")
    )
    assert_same_rows(read_table(spark, store, "purchases"), loaded + appended)


def test_every_job_has_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            main(argv)
        assert exc_info.value.code == 0
        assert "usage: ledgerwood" in capsys.readouterr().out
