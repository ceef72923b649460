"""Invariants of the pipeline and brute-force checks of the core operators on generated rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import sequences
from strata.operators.dedup import latest_per_key
from strata.plans import quality, sales
from strata.sources.tables import read_table

FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_refined_keys_unique_and_rows_accounted(spark, odd):
    raw_c, raw_o = read_table(spark, odd, "landed_customers"), read_table(spark, odd, "landed_orders")
    for key, refined in (("customer_id", sales.refine_customers(raw_c)), ("order_id", sales.refine_orders(raw_o))):
        assert refined.groupBy(key).count().where("count > 1").count() == 0
    for r in quality.run_layer_row_accounting(spark, odd).collect():
        assert r.raw_rows == r.superseded_rows + r.dropped_rows + r.refined_rows
        assert r.keys == r.dropped_rows + r.refined_rows


def test_summary_does_not_depend_on_partitioning(spark, odd):
    raw_c, raw_o = read_table(spark, odd, "landed_customers"), read_table(spark, odd, "landed_orders")
    results = []
    for n in (1, 13):
        c, o = raw_c.repartition(n), raw_o.repartition(n, "customer_id")
        results.append(sorted(sales.customer_sales_summary(sales.refine_customers(c), sales.refine_orders(o)).collect(), key=repr))
    assert results[0] == results[1]


def _brute_latest(rows, order_idx):
    def rank(r):
        # Descending with nulls losing: a present value beats a null, then larger values win.
        return tuple((r[i] is not None, r[i] if r[i] is not None else 0) for i in order_idx)

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return {k: rank(v) for k, v in best.items()}


keys = st.sampled_from(["a", "b", "c", None])
small = st.one_of(st.none(), st.integers(0, 3))
row = st.tuples(keys, small, small, st.sampled_from(["x", "y", None]))


@FAST
@given(st.lists(row, min_size=1, max_size=40))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, u int, v string")
    got = {r.k: (r.t, r.u, r.v) for r in latest_per_key(df, ["k"], ["t", "u", "v"]).collect()}
    want = _brute_latest(rows, [1, 2, 3])
    assert set(got) == set(want)
    for k, values in got.items():
        assert tuple((v is not None, v if v is not None else 0) for v in values) == want[k]


@FAST
@given(st.lists(st.tuples(st.sampled_from(["j1", "j2"]), st.booleans()), min_size=1, max_size=60), st.integers(1, 6))
def test_streaks_match_a_sequential_scan(spark, flags, parts):
    start = datetime(2026, 10, 1)
    rows = [(k, start + timedelta(minutes=i), i, f) for i, (k, f) in enumerate(flags)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i long, f boolean")
    got = sorted((r.k, r._first.i, r.length) for r in sequences.streaks(df, "k", ["t", "i"], F.col("f"), parts).collect())
    want = []
    for key in ("j1", "j2"):
        current = None
        for k, _, i, f in rows:
            if k != key:
                continue
            if f:
                current = [i, 1] if current is None else [current[0], current[1] + 1]
            elif current is not None:
                want.append((key, current[0], current[1]))
                current = None
        if current is not None:
            want.append((key, current[0], current[1]))
    assert got == sorted(want)


@FAST
@given(st.lists(st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 5)), min_size=1, max_size=50), st.integers(1, 7))
def test_neighbours_and_counts_match_sorted_lists(spark, items, parts):
    rows = [(k, i, v) for i, (k, v) in enumerate(items)]
    df = spark.createDataFrame(rows, "k string, i long, v int")
    ranged = sequences.ranged(df, "k", ["i"], parts)
    got = {(r.k, r.i): r for r in sequences.running_count(sequences.neighbours(ranged, "k", ["i"], ["v"]), "k", ["i"]).collect()}
    for key in ("p", "q", "r"):
        seq = [(i, v) for k, i, v in rows if k == key]
        for pos, (i, v) in enumerate(seq):
            r = got[(key, i)]
            assert r._count == pos + 1
            assert (r._prev.v if r._prev else None) == (seq[pos - 1][1] if pos else None)
            assert (r._next.v if r._next else None) == (seq[pos + 1][1] if pos + 1 < len(seq) else None)


@FAST
@given(st.lists(st.integers(-10**9, 10**12), min_size=1, max_size=200), st.sampled_from([1, 10, 100, 1000]))
def test_money_cast_rounds_the_shortest_text_half_away_from_zero(spark, ints, scale):
    from decimal import ROUND_HALF_UP, Decimal

    from strata.functions.columns import to_money

    values = [i / scale for i in ints]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "a double").select(to_money("a")).collect()]
    for v, g in zip(values, got):
        want = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert g == (want if abs(want) < Decimal("100000000") else None), v


words = st.text(alphabet="aBcDeZ \t", max_size=12)


@FAST
@given(st.lists(st.one_of(st.none(), words), min_size=1, max_size=30))
def test_segment_normalisation_matches_its_definition(spark, labels):
    from strata.functions.columns import normalise_label

    def expected(s):
        if s is None:
            return None
        return " ".join(w[:1].upper() + w[1:].lower() for w in s.strip(" ").split(" "))

    got = [r[0] for r in spark.createDataFrame([(s,) for s in labels], "s string").select(normalise_label("s")).collect()]
    assert got == [expected(s) for s in labels]


names = st.sampled_from(["a", "b", "c", "d", "e", "ghost"])


@FAST
@given(st.dictionaries(st.sampled_from(["a", "b", "c", "d", "e"]), st.lists(names, max_size=3), min_size=1))
def test_dependency_levels_match_a_recursive_definition(spark, graph):
    from strata.plans import analytics

    rows = [("j", task, deps) for task, deps in graph.items()]
    tasks = spark.createDataFrame(rows, "job_id string, task_key string, depends_on_keys array<string>").selectExpr(
        "*", "timestamp_seconds(0) AS change_time"
    )
    got = {r.task_key: (r.level, r.dangling) for r in analytics.task_dependency_levels(tasks).collect()}

    def level(task, path=()):
        if task in path:
            return None
        inside = [d for d in set(graph[task]) if d in graph]
        if not inside:
            return 0
        below = [level(d, path + (task,)) for d in inside]
        return None if any(b is None for b in below) else 1 + max(below)

    want = {t: (level(t), len({d for d in deps if d not in graph})) for t, deps in graph.items()}
    assert got == want


@FAST
@given(
    st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.lists(st.sampled_from(["a", "b", "c", "d", "x"]), max_size=2), min_size=1),
    st.dictionaries(st.sampled_from(["a", "b", "c", "d", "extra"]), st.one_of(st.none(), st.integers(0, 50)), min_size=1),
)
def test_critical_path_matches_brute_force(spark, graph, times):
    from strata.operators import graph as g

    tasks = spark.createDataFrame(
        [("j", t, deps) for t, deps in graph.items()], "job_id string, task_key string, depends_on_keys array<string>"
    ).selectExpr("*", "timestamp_seconds(0) AS change_time")
    summary = spark.createDataFrame(
        [(i, "j", 7, t, s) for i, (t, s) in enumerate(times.items())],
        "run_id long, job_id string, job_run_id long, task_key string, execution_seconds long",
    )
    latest = g.latest_task_graph(tasks)
    (row,) = g.critical_paths(summary, g.job_plans(latest, g.dependency_levels(latest))).collect()

    cost = {t: (times.get(t) or 0) for t in set(graph) | set(times)}
    edges = {t: [d for d in set(graph.get(t, [])) if d in graph] for t in cost}

    def cyclic(t, path=()):
        return t in path or any(cyclic(d, path + (t,)) for d in edges[t])

    def chain(t):
        return cost[t] + max((chain(d) for d in edges[t]), default=0)

    assert row.total_seconds == sum(times.get(t) or 0 for t in times)
    if any(cyclic(t) for t in graph):
        assert row.critical_seconds is None
    else:
        assert row.critical_seconds == max(chain(t) for t in cost)
