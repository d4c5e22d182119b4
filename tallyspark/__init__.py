"""tallyspark: retail sales ingestion and reporting on Apache Spark.

The package loads delivered store and sales files into a store dimension, a
de-duplicated sales fact table and a per-file batch log, and builds reports
and analyses over them, all as DataFrame jobs.

Layout:
  functions/  column expressions (cleaning, parsing, routing)
  operators/  DataFrame-to-DataFrame steps (validation, merges, reports, analyses)
  sources/    table loading, CSV delivery reading, the warehouse store, report CSV sink
  plans/      end-to-end jobs (ingest, replay of daily runs, report writing)
  streaming/  Structured Streaming ingestion
"""

__version__ = "0.1.0"
