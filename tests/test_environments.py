"""Taken-over, pruned and masked raw tables, and files with changed columns, over small rows made up for these tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from strata.plans.environments import prune_history, seed_test_environment, take_over
from strata.plans.refresh import Environment, refresh
from strata.sources.landing import ORDER_SCHEMA, IngestPaths, ingest_csv, raw_schema, read_raw
from strata.sources.tables import Hdfs, fresh_dir

CUSTOMERS = "customer_id string, name string, email string, segment string, _source_file string, _ingested_at timestamp"
ORDERS = "order_id string, customer_id string, amount double, status string, order_date date, _source_file string, _ingested_at timestamp"
HEADER = "order_id,customer_id,amount,status,order_date"


def moment(day: int) -> datetime:
    return datetime(2026, 11, day, 23, tzinfo=timezone.utc)


def raw_tables(spark):
    customers = [("c1", "Ann Bee", "ann@example.com", "smb", "/old/customers_20261101.csv", moment(1)), (None, " ", "", None, "/old/customers_20261101.csv", moment(1))]
    orders = [
        ("o1", "c1", 10.0, "pending", None, "/old/orders_20261101.csv", moment(1)),
        ("o1", "c1", 10.0, "completed", None, "/old/orders_20261102.csv", moment(2)),
        ("o1", "c1", 12.0, "completed", None, "/old/orders_20261103.csv", moment(3)),
        (None, "c1", 1.0, "completed", None, "/old/orders_20261101.csv", moment(1)),
    ]
    return spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(orders, ORDERS)


def summary(spark, root: str) -> list[tuple]:
    return [(r.customer_id, float(r.total_amount), r.order_count) for r in Environment(spark, root).tables.read("gold_customer_sales_summary").collect()]


def test_files_of_an_older_system_are_not_taken_again_even_after_pruning(spark):
    root, landing, fs = fresh_dir(spark, "env"), fresh_dir(spark, "landing"), Hdfs(spark)
    for _ in range(2):
        env = take_over(spark, root, *raw_tables(spark))
        assert env.raw(env.current_generation(), "orders").count() == 4
    # Under this name the older system took other rows.
    fs.write_text(f"{landing}/orders_20261101.csv", f"{HEADER}\no9,c1,900.00,completed,2026-11-01\n")
    fs.write_text(f"{landing}/orders_20261104.csv", f"{HEADER}\no2,c1,5.00,completed,2026-11-04\n")
    refresh(spark, root, landing, fail_on_check=False)
    # The order without an id adds to the total but isn't counted.
    assert summary(spark, root) == [("c1", 18.0, 2)]

    counts = {r.source_file.rsplit("/", 1)[-1]: (r.rows_before, r.rows_deleted) for r in prune_history(spark, root, moment(2)).collect()}
    assert counts == {"customers_20261101.csv": (2, 0), "orders_20261101.csv": (2, 1), "orders_20261102.csv": (1, 0), "orders_20261103.csv": (1, 0), "orders_20261104.csv": (1, 0)}
    assert not any(r.rows_deleted for r in prune_history(spark, root, moment(2)).collect())
    assert sum(r.rows_deleted for r in prune_history(spark, root, moment(3)).collect()) == 1
    fs.write_text(f"{landing}/orders_20261105.csv", f"{HEADER}\no3,c1,1.00,completed,2026-11-05\n")
    refresh(spark, root, landing, fail_on_check=False)
    assert summary(spark, root) == [("c1", 19.0, 3)]


def test_masked_copies_keep_links_and_blanks(spark):
    copies = []
    for secret in ("made up", "made up", "another"):
        env = seed_test_environment(spark, fresh_dir(spark, "env"), *raw_tables(spark), secret)
        copies.append([env.raw(env.current_generation(), entity) for entity in ("customers", "orders")])
    rows = [[sorted(map(str, table.collect())) for table in copy] for copy in copies]
    assert rows[0] == rows[1] and rows[0] != rows[2]
    blank, ann = copies[0][0].orderBy("customer_id").collect()
    assert (blank.customer_id, blank.name, blank.email) == (None, " ", "")
    assert {ann.customer_id, ann.name, ann.email}.isdisjoint({"c1", "Ann Bee", "ann@example.com"}) and ann.segment == "smb"
    assert {r.customer_id for r in copies[0][1].collect()} == {ann.customer_id}


def test_columns_are_matched_by_name(spark):
    landing, fs = fresh_dir(spark, "landing"), Hdfs(spark)
    paths = IngestPaths.under(fresh_dir(spark, "env"), "orders")

    def ingest(**options):
        ingest_csv(spark, landing, "orders", ORDER_SCHEMA, paths, **options)
        return sorted(map(tuple, read_raw(spark, paths, raw_schema(spark, paths, ORDER_SCHEMA)).drop("order_date", "_source_file", "_ingested_at").collect()))

    fs.write_text(f"{landing}/orders_1.csv", f"{HEADER}\no1,c1,1.50,completed,2026-11-01\n")
    assert ingest() == [("o1", "c1", 1.5, "completed")]
    fs.write_text(f"{landing}/orders_2.csv", "note,status,order_date,amount,customer_id,order_id\n\n\"a, b\",,2026-11-02,2,c2,o2\n")
    with pytest.raises(Exception):
        ingest()
    for _ in range(2):
        assert ingest(changed_columns=True) == [("o1", "c1", 1.5, "completed", None), ("o2", "c2", 2.0, None, "a, b")]
    fs.write_text(f"{landing}/orders_3.csv", "order_id,customer_id,status,order_date\no3,c3,completed,2026-11-03\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        ingest(changed_columns=True)
    fs.write_text(f"{landing}/orders_3.csv", f"{HEADER}\no3,c3,three,completed,2026-11-03\n")
    with pytest.raises(Exception):
        ingest(changed_columns=True)
    fs.write_text(f"{landing}/orders_3.csv", f"{HEADER}\no3,c3,3,completed,2026-11-03\n")
    assert ingest(changed_columns=True)[2] == ("o3", "c3", 3.0, "completed", None)
