"""The daily refresh over small landed files made up for these tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from strata.plans import checks
from strata.plans.refresh import Environment, refresh, roll_back
from strata.sources.logs import KeyedLog
from strata.sources.tables import Hdfs, fresh_dir

FIRST_RUN = datetime(2026, 12, 1, 23, tzinfo=timezone.utc)


def land(spark, folder: str, day: str, orders: list[str]) -> None:
    fs = Hdfs(spark)
    fs.write_text(f"{folder}/customers_{day}.csv", "customer_id,name,email,segment\nc1,Ann Bee,ann@example.com,smb\n")
    fs.write_text(f"{folder}/orders_{day}.csv", "\n".join(["order_id,customer_id,amount,status,order_date", *orders, ""]))


def summary(spark, root: str) -> list[tuple]:
    table = Environment(spark, root).tables.read("gold_customer_sales_summary")
    return [(r.customer_id, float(r.total_amount), r.order_count) for r in table.collect()]


def test_a_run_with_an_earlier_clock_loses_no_rows(spark):
    root, landing = fresh_dir(spark, "refresh"), fresh_dir(spark, "landing")
    land(spark, landing, "20261201", ["o1,c1,10.00,completed,2026-12-01"])
    refresh(spark, root, landing, run_time=FIRST_RUN, fail_on_check=False)
    land(spark, landing, "20261202", ["o2,c1,5.50,completed,2026-12-02"])
    refresh(spark, root, landing, run_time=FIRST_RUN - timedelta(seconds=30), fail_on_check=False)
    assert summary(spark, root) == [("c1", 15.5, 2)]


def test_readers_keep_the_old_tables_when_a_run_breaks_off(spark, monkeypatch):
    root, landing = fresh_dir(spark, "refresh"), fresh_dir(spark, "landing")
    land(spark, landing, "20261201", ["o1,c1,10.00,completed,2026-12-01"])
    refresh(spark, root, landing, run_time=FIRST_RUN, fail_on_check=False)
    land(spark, landing, "20261202", ["o2,c1,5.50,completed,2026-12-02"])

    def broken(*_):
        raise RuntimeError("made up for this test")

    with monkeypatch.context() as patched:
        patched.setattr(checks, "validation_report", broken)
        with pytest.raises(RuntimeError, match="made up"):
            refresh(spark, root, landing, fail_on_check=False)
    assert summary(spark, root) == [("c1", 10.0, 1)]
    assert Environment(spark, root).tables.read("silver_orders").count() == 1
    refresh(spark, root, landing, fail_on_check=False)
    assert summary(spark, root) == [("c1", 15.5, 2)]


def test_runs_are_logged_and_can_be_returned_to(spark):
    root, landing = fresh_dir(spark, "refresh"), fresh_dir(spark, "landing")
    land(spark, landing, "20261201", ["o1,c1,10.00,completed,2026-12-01"])
    refresh(spark, root, landing)
    # Both new orders are dropped by the amount rule, so more than a fifth of the rows is lost.
    land(spark, landing, "20261202", ["o2,c1,-5.50,completed,2026-12-02", "o3,c1,,completed,2026-12-02"])
    with pytest.raises(checks.ValidationError):
        refresh(spark, root, landing)
    refresh(spark, root, landing, fail_on_check=False)
    env = Environment(spark, root)
    log = [tuple(r)[:7] for r in env.run_log().orderBy("run").collect()]
    assert log == [(1, 1, 1, 1, 1, 3, ""), (2, 1, 1, 1, 2, 3, "quarantine_rate"), (3, 0, 0, 0, 0, 3, "quarantine_rate")]

    first = env.runs()[0]["tables"]
    for _ in range(2):
        roll_back(spark, root, 1)
        assert env.tables.root == first and len(env.releases()) == 4
    for run, kept in ((0, 30), (4, 30), (1, 2)):
        with pytest.raises(ValueError, match="not kept"):
            roll_back(spark, root, run, kept)
    assert env.tables.root == first
    refresh(spark, root, landing, fail_on_check=False)
    assert env.tables.read("silver_customers").count() == 1 and env.run_log().count() == 4


def test_overwritten_files_replace_exactly_their_rows(spark):
    root, landing = fresh_dir(spark, "refresh"), fresh_dir(spark, "landing")
    land(spark, landing, "20261201", ["o1,c1,10.00,completed,2026-12-01", "o2,c1,3.00,completed,2026-12-01"])
    refresh(spark, root, landing, run_time=FIRST_RUN)
    land(spark, landing, "20261202", ["o2,c1,4.00,completed,2026-12-02"])
    refresh(spark, root, landing, run_time=FIRST_RUN + timedelta(days=1), fail_on_check=False)
    # The first file now has another amount for o1, and an older version of o2 that still loses.
    land(spark, landing, "20261201", ["o1,c1,20.00,completed,2026-12-01", "o2,c1,9.00,completed,2026-12-01"])
    refresh(spark, root, landing, fail_on_check=False)
    assert summary(spark, root) == [("c1", 14.0, 2)]
    env = Environment(spark, root)
    for _ in range(2):
        refresh(spark, root, landing, fail_on_check=False, corrections=True)
        assert summary(spark, root) == [("c1", 24.0, 2)]
        assert len(env._corrections(env.current_generation(), "orders")) == 1
    land(spark, landing, "20261203", ["o3,c1,1.00,completed,2026-12-03"])
    refresh(spark, root, landing, fail_on_check=False)
    assert summary(spark, root) == [("c1", 25.0, 3)]


def test_a_batch_written_again_is_not_hidden_by_its_old_snapshot(spark):
    log = KeyedLog(fresh_dir(spark, "log"), ["k"], compact_every=1)
    log.append(spark.createDataFrame([("a", 1)], "k string, v int"), 0)
    log.append(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), 0)
    assert sorted(r.k for r in log.read(spark).collect()) == ["a", "b"]


def test_snapshots_of_a_growing_log_stay_in_proportion_to_its_batches(spark):
    log, fs = KeyedLog(fresh_dir(spark, "log"), ["k"], compact_every=1), Hdfs(spark)
    for b in range(12):
        log.append(spark.range(b * 5000, (b + 1) * 5000).toDF("k"), b)
    assert fs.size(log.snapshots) <= 2 * fs.size(log.batches)
    assert log.read(spark).distinct().count() == 60_000
