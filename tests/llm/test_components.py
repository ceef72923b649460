"""Connected components of small graphs, and the size of the steps that find them."""

from __future__ import annotations

from strata.llm.components import connected_components


def test_a_long_chain_and_a_pair_are_two_components(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(20)] + [(31, 30), (30, 30)], "a long, b long")
    found = {r.node: r.component_id for r in connected_components(links).collect()}
    assert found == {k: 0 for k in range(21)} | {30: 30, 31: 30}


def test_no_step_plans_the_same_joins_again(spark, monkeypatch):
    """Every stored step has two joins at most, so that planning many rounds doesn't fill the driver's memory."""
    links = spark.createDataFrame([(k, k + 1) for k in range(6)], "a long, b long")
    kind, joins = type(links), []
    stored = kind.checkpoint

    def checkpoint(frame, *args, **options):
        joins.append(frame._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return stored(frame, *args, **options)

    monkeypatch.setattr(kind, "checkpoint", checkpoint)
    assert {r.component_id for r in connected_components(links).collect()} == {0}
    assert 0 < max(joins) <= 2
