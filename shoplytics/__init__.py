"""Spark analytics for an e-commerce app: device activity, orders and daily sales.

The package is layered the way a data team would maintain it:

* ``sources``   -- readers for the raw landing tables and writers for serving tables.
* ``functions`` -- column expressions (JSON decoding, UTC date parts, tokeniser, masks).
* ``operators`` -- DataFrame -> DataFrame building blocks (decoders, dedup, search, graph).
* ``plans``     -- named jobs that read raw tables from a folder and answer one question.
* ``streaming`` -- Structured Streaming versions of the ingest jobs.

Every job is declarative Spark (DataFrame API); Catalyst chooses the physical plan.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
