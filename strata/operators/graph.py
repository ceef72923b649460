"""Task dependency graphs: depth of each task and the critical path of each job run.

Levels are found by relaxation rounds over the edge table: a round gives a level to every task
whose dependencies all have one, so the number of rounds is the depth of the deepest graph plus one,
whatever the number of jobs or tasks. Tasks on a cycle, or downstream of one, never get a level.
Each round is checkpointed to the shared checkpoint folder so the lineage stays short.

The critical path of a run follows the graph in level order. Task times of a run are gathered into
one map per run (a run has at most the tasks of its job), and the longest chain is folded over the
job's tasks sorted by level with SQL higher-order functions, so the whole pass stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_task_graph(job_tasks: DataFrame) -> DataFrame:
    """Rows of each job's latest definition (its greatest ``change_time``), copies removed."""
    latest = job_tasks.groupBy("job_id").agg(F.max("change_time").alias("change_time"))
    return job_tasks.join(latest, ["job_id", "change_time"], "left_semi").dropDuplicates(["job_id", "task_key"])


def graph_edges(tasks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nodes, edges inside each job, and the number of distinct dependencies naming no task of the job."""
    nodes = tasks.select("job_id", "task_key").distinct()
    named = tasks.select("job_id", "task_key", F.explode(F.array_distinct("depends_on_keys")).alias("dep")).distinct()
    targets = nodes.select("job_id", F.col("task_key").alias("dep"))
    edges = named.join(targets, ["job_id", "dep"], "left_semi")
    dangling = named.join(targets, ["job_id", "dep"], "left_anti").groupBy("job_id", "task_key").agg(
        F.count_distinct("dep").cast("int").alias("dangling")
    )
    return nodes, edges, dangling


def dependency_levels(tasks: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``job_id, task_key, level, dangling``; level is null on and downstream of cycles."""
    nodes, edges, dangling = graph_edges(tasks)
    edges = edges.checkpoint()
    # Roots: tasks without an edge. Their plan reads the checkpointed edges, so it stays short.
    known = nodes.join(edges.select("job_id", "task_key").distinct(), ["job_id", "task_key"], "left_anti").select(
        "job_id", "task_key", F.lit(0).alias("level")
    )
    frontier = known
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        # Only tasks with an edge into the newest level can change this round.
        touched = edges.join(frontier.select("job_id", F.col("task_key").alias("dep")), ["job_id", "dep"], "left_semi")
        candidates = edges.join(touched.select("job_id", "task_key").distinct(), ["job_id", "task_key"], "left_semi")
        resolved = (
            candidates.join(known.select("job_id", F.col("task_key").alias("dep"), F.col("level").alias("_dep_level")), ["job_id", "dep"], "left")
            .groupBy("job_id", "task_key")
            .agg(F.count(F.lit(1)).alias("_deps"), F.count("_dep_level").alias("_known"), F.max("_dep_level").alias("_top"))
            .where(F.col("_deps") == F.col("_known"))
            .select("job_id", "task_key", (F.col("_top") + 1).alias("level"))
            .join(known, ["job_id", "task_key"], "left_anti")
        ).checkpoint()
        if resolved.isEmpty():
            break
        # A union of checkpointed pieces keeps the lineage flat without another write.
        known = known.unionByName(resolved)
        frontier = resolved
    return (
        nodes.join(known, ["job_id", "task_key"], "left")
        .join(dangling, ["job_id", "task_key"], "left")
        .select("job_id", "task_key", F.col("level").cast("int").alias("level"), F.coalesce("dangling", F.lit(0)).cast("int").alias("dangling"))
    )


def with_dependents(tasks: DataFrame, edges: DataFrame) -> DataFrame:
    """``job_id, task_key`` of ``tasks`` and of all tasks that depend on one of them, directly or not.

    Each round follows the edges of the tasks found last, so cycles end too.
    """
    known = newest = tasks.select("job_id", "task_key").distinct().checkpoint()
    while not newest.isEmpty():
        behind = edges.join(newest.select("job_id", F.col("task_key").alias("dep")), ["job_id", "dep"], "left_semi")
        newest = behind.select("job_id", "task_key").distinct().join(known, ["job_id", "task_key"], "left_anti").checkpoint()
        known = known.unionByName(newest)
    return known


def job_plans(tasks: DataFrame, levels: DataFrame) -> DataFrame:
    """Per job: its tasks sorted by level with their in-job dependencies, and whether it has a cycle."""
    _, edges, _ = graph_edges(tasks)
    deps = edges.groupBy("job_id", "task_key").agg(F.collect_set("dep").alias("deps"))
    per_task = levels.join(deps, ["job_id", "task_key"], "left").select(
        "job_id", F.struct("level", "task_key", F.coalesce("deps", F.array().cast("array<string>")).alias("deps")).alias("node")
    )
    return per_task.groupBy("job_id").agg(
        F.array_sort(F.collect_list("node")).alias("plan"), F.bool_or(F.col("node.level").isNull()).alias("has_cycle")
    )


def critical_paths(task_summary: DataFrame, plans: DataFrame) -> DataFrame:
    """Per job run: the smallest job id, the sum of task times and the longest dependent chain of task times.

    A task's time is the sum of its task runs' execution seconds in that run (null counts 0). Graph
    tasks that did not run count 0; tasks that ran but are not in the graph stand alone.
    """
    per_task = task_summary.groupBy("job_run_id", "task_key").agg(
        F.min("job_id").alias("job_id"), F.sum(F.coalesce("execution_seconds", F.lit(0))).alias("t")
    )
    per_run = per_task.groupBy("job_run_id").agg(
        F.min("job_id").alias("job_id"),
        F.sum("t").cast("bigint").alias("total_seconds"),
        F.map_from_entries(F.collect_list(F.struct("task_key", "t"))).alias("times"),
    )
    joined = per_run.join(plans, "job_id", "left")
    fold = F.expr(
        """
        aggregate(
          concat(
            coalesce(plan, array()),
            transform(
              filter(map_keys(times), k -> NOT array_contains(transform(coalesce(plan, array()), n -> n.task_key), k)),
              k -> named_struct('level', 0, 'task_key', k, 'deps', cast(array() AS array<string>)))),
          cast(map() AS map<string, bigint>),
          (acc, n) -> map_concat(acc, map(n.task_key,
              coalesce(times[n.task_key], 0L)
              + coalesce(array_max(transform(n.deps, d -> acc[d])), 0L))))
        """
    )
    return joined.select(
        "job_run_id",
        "job_id",
        "total_seconds",
        F.when(~F.coalesce("has_cycle", F.lit(False)), F.array_max(F.map_values(fold))).cast("bigint").alias("critical_seconds"),
    )
