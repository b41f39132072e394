"""drivelog: multi-sensor driving recordings to analysis tables and training sets on Spark.

Operators are plain functions from DataFrames to DataFrames (``drivelog.operators``), with
sources, sinks, scalar column functions, end-to-end jobs (``drivelog.plans``) and Structured
Streaming forms of the export (``drivelog.streaming``) around them.
"""

__version__ = "0.1.0"
