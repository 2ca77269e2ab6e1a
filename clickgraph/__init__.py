"""Link analysis of wiki clickstream data and of benchmark resource samples, on Spark.

Modules:

- ``sources``: reading dump lines, typed clickstream records and sampler files; text
  sinks and rank snapshots.
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning, graph aggregates,
  PageRank variants, rankings, communities, resource series, estimates).
- ``plans``: the ready-made jobs and reports, each reading the stored tables.
- ``streaming``: Structured Streaming versions of the ingest and sampling jobs.
"""

__all__ = ["session"]
