"""Named row-level quality rules.

An ``Expectation`` is a boolean predicate with a name and an action:

- ``drop``: rows that break the rule are removed from the output;
- ``warn``: rows are kept and only counted.

A row breaks a rule when its predicate is false **or null**. All rules of a dataset are judged on the
same rows, before any row is dropped, so the counts of one rule do not depend on another.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in (DROP, WARN):
            raise ValueError(f"unknown action {self.action!r} for rule {self.name}")

    def holds(self) -> Column:
        """True when the row passes; a null predicate counts as a failure."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))

    def breaks(self) -> Column:
        return ~self.holds()


def _all_hold(rules: Sequence[Expectation]) -> Column:
    return reduce(lambda a, b: a & b, (r.holds() for r in rules), F.lit(True))


def apply_expectations(df: DataFrame, rules: Sequence[Expectation], observation: Observation | None = None) -> DataFrame:
    """Drop the rows that break a ``drop`` rule.

    When an ``Observation`` is given, the number of rows checked and the failures of every rule are
    recorded by the first action on the result, measured before the drop filter.
    """
    if observation is not None:
        metrics = [F.count(F.lit(1)).alias("checked")]
        metrics += [F.count_if(r.breaks()).alias(r.name) for r in rules]
        df = df.observe(observation, *metrics)
    drops = [r for r in rules if r.action == DROP]
    return df.where(_all_hold(drops)) if drops else df


def observed_counts(spark, observation: Observation, rules: Sequence[Expectation], dataset: str) -> DataFrame:
    """The counts an ``apply_expectations`` observation recorded, as ``expectation_metrics`` rows.

    Only valid after an action on the observed DataFrame has finished.
    """
    values = observation.get
    checked = int(values.get("checked", 0))
    rows = [(dataset, r.name, r.action, checked, checked - int(values.get(r.name, 0)), int(values.get(r.name, 0))) for r in rules]
    return spark.createDataFrame(rows, "dataset string, rule string, action string, checked bigint, passed bigint, failed bigint")


def expectation_metrics(df: DataFrame, rules: Sequence[Expectation], dataset: str) -> DataFrame:
    """One row per rule: ``dataset, rule, action, checked, passed, failed``, from a single aggregate."""
    counts = df.agg(
        F.count(F.lit(1)).alias("checked"),
        *[F.count_if(r.breaks()).alias(f"_f{i}") for i, r in enumerate(rules)],
    )
    per_rule = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"), F.col(f"_f{i}").alias("failed"))
            for i, r in enumerate(rules)
        ]
    )
    return (
        counts.select(F.col("checked"), F.inline(per_rule))
        .select(
            F.lit(dataset).alias("dataset"),
            "rule",
            "action",
            F.col("checked").cast("bigint").alias("checked"),
            (F.col("checked") - F.col("failed")).cast("bigint").alias("passed"),
            F.col("failed").cast("bigint").alias("failed"),
        )
    )


def failures(df: DataFrame, rules: Sequence[Expectation], actions: Sequence[str] = (DROP,)) -> DataFrame:
    """Rows breaking any of ``rules`` with the given actions, with the first broken rule's name in ``rule``."""
    chosen = [r for r in rules if r.action in actions]
    if not chosen:
        return df.where(F.lit(False)).withColumn("rule", F.lit(None).cast("string"))
    first = F.coalesce(*[F.when(r.breaks(), F.lit(r.name)) for r in chosen])
    return df.withColumn("rule", first).where(F.col("rule").isNotNull())
