"""Differences between environments, against a plain comparison of all rows."""

from __future__ import annotations

from strata.plans import comparison
from strata.plans.comparison import KEYS, Rules
from strata.sources.tables import fresh_dir, read_table


def test_differences_of_two_small_tables(spark):
    schema = "id string, b int, a string"
    old = spark.createDataFrame([("same", 1, None), ("gone", 1, "x"), ("both", 1, "x"), (None, 1, "x")], schema)
    new = spark.createDataFrame([("same", 1, None), ("new", 1, "x"), ("both", None, "y"), (None, 2, "x")], schema)
    found = {tuple(r) for r in comparison.table_differences(old, new, "id").collect()}
    assert found == {("gone", "only_production", None), ("new", "only_candidate", None), ("both", "changed", "a,b"), (None, "changed", "b")}


def test_environments_differ_only_where_their_tables_do(spark, odd):
    raw = [read_table(spark, odd, f"landed_{e}") for e in ("customers", "orders")]
    one, same, trial = (comparison.build_environment(spark, fresh_dir(spark, "env"), *raw, r) for r in (Rules(), Rules(), comparison.STRICTER))
    assert comparison.compare_environments(one, same).isEmpty()
    found = {(r.table_name, r.record_key): (r.difference, r.changed_columns) for r in comparison.compare_environments(one, trial).collect()}
    expected = {}
    for name, key in KEYS.items():
        old, new = ({r[key]: r.asDict() for r in env.read(name).collect()} for env in (one, trial))
        for k in old.keys() | new.keys():
            if k not in new or k not in old:
                expected[name, k] = ("only_production" if k in old else "only_candidate", None)
            elif old[k] != new[k]:
                expected[name, k] = ("changed", ",".join(sorted(c for c in old[k] if old[k][c] != new[k][c])))
    assert found == expected and len({d for d, _ in found.values()}) == 3
    swapped = comparison.compare_environments(trial, one).collect()
    turned = {"only_production": "only_candidate", "only_candidate": "only_production", "changed": "changed"}
    assert {(r.table_name, r.record_key): (turned[r.difference], r.changed_columns) for r in swapped} == expected
