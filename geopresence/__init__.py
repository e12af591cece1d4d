"""Geographic presence and coverage analytics on Spark.

The package turns uploaded zone layers (shapefiles), lists of postal or
department codes and interactive selection logs into presence layers,
coverage figures and vector maps, and archives raw vehicle telemetry into a
daily Parquet layout.  Every job is a lazy DataFrame plan: the caller hands in
DataFrames (or a folder of tables) and receives DataFrames back.

Sub-packages:

* ``functions``  column expressions (code padding, telemetry validation, ring geometry)
* ``sources``    readers for tables, code-list CSV folders, shapefile bundles
* ``operators``  DataFrame -> DataFrame building blocks (matching, selections, fleet stats)
* ``plans``      end-to-end jobs, one function per named query, taking ``(spark, folder)``
* ``streaming``  Structured Streaming jobs over the raw telemetry stream
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
