"""Synthetic batches: shapes, planted defect rates, repeatability and independence from partitioning."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import functions as F

from strata.sources import synth


def test_customer_batch_shape_and_rates(spark):
    batch = synth.generate_customers(spark, 20_000, seed=7, batch_date="2026-10-01")
    rows = batch.collect()
    assert len({r.customer_id for r in rows}) == 20_000
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.customer_id) for r in rows)
    missing = sum(r.email == "" for r in rows) / len(rows)
    assert abs(missing - synth.MISSING_EMAIL_RATE) < 0.01
    for segment, weight in synth.SEGMENTS:
        assert abs(sum(r.segment == segment for r in rows) / len(rows) - weight) < 0.015
    assert all(r.email == "" or r.email == r.email.lower() and "@" in r.email for r in rows)


def test_order_batch_refers_to_its_customers(spark):
    customers = synth.generate_customers(spark, 300, seed=7, batch_date="2026-10-01")
    orders = synth.generate_orders(spark, 20_000, 300, seed=7, batch_date="2026-10-01")
    assert orders.join(customers, "customer_id", "left_anti").count() == 0
    stats = synth.defect_counts(orders, {"negative": F.col("amount") < 0}).first()
    assert abs(stats.negative / stats.rows - synth.NEGATIVE_AMOUNT_RATE) < 0.01
    bounds = orders.agg(F.min("order_date"), F.max("order_date"), F.min("amount"), F.max("amount")).first()
    assert bounds[0] >= date(2026, 9, 1) and bounds[1] <= date(2026, 10, 1)
    assert bounds[2] >= -500 and bounds[3] <= 5000
    cents = orders.select(((F.col("amount") * 100) - F.round(F.col("amount") * 100)).alias("d")).agg(F.max(F.abs("d"))).first()[0]
    assert cents < 1e-6


def test_batches_repeat_and_ignore_partitioning(spark):
    a = synth.generate_orders(spark, 1000, seed=3, batch_date="2026-11-02")
    b = synth.generate_orders(spark, 1000, seed=3, batch_date="2026-11-02").repartition(7)
    assert sorted(a.collect()) == sorted(b.collect())
    c = synth.generate_orders(spark, 1000, seed=4, batch_date="2026-11-02")
    assert sorted(a.collect()) != sorted(c.collect())
