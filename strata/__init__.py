"""strata: layered (raw, refined, summary) data pipelines with row-level quality rules on Apache Spark.

The package is a set of DataFrame-to-DataFrame operators and a few jobs built from them:

- ``sources``: incremental CSV ingest with provenance, schema inference, file manifests, dated CSV export
  and a small versioned table store.
- ``operators``: latest version per key, named quality rules, profiles, version history, timeline
  collapsing, dependency graphs, approximate statistics and anomaly flags.
- ``plans``: the customer/order pipeline (refine, summarise, reconcile, validate), delivery reports
  and operational reports over job, pipeline and usage logs.
- ``streaming``: Structured Streaming versions of the stateful jobs.
"""

__version__ = "0.1.0"
