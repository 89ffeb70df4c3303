"""groovelake: snapshot lakehouse jobs and data-quality audits for a music catalogue, on Spark.

The package is organised by role:

* ``functions`` - column expressions shared by every job (blank tests, name normalisation,
  list splitting, year parsing, random ordering keys).
* ``sources`` - typed Parquet scans, the XML release feed parser, the run-based snapshot
  store and the report sink.
* ``operators`` - generic DataFrame-to-DataFrame building blocks: profiles, reference
  checks, sampling, graph iterations, snapshot comparison and sketches.
* ``plans`` - the catalogue jobs built from those operators; each takes a SparkSession and a
  run folder holding one Parquet table per catalogue table.
* ``streaming`` - Structured Streaming jobs over the XML feed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
