"""Monthly fire-risk panels on Spark.

The library turns landed raw data (unit boundaries, climate responses, satellite
point detections, request windows and logs) into unit-by-month feature panels,
tree-ensemble risk scores, evaluation tables and multi-criteria risk classes.
Every step is a DataFrame, Spark SQL or Spark ML job.
"""

__version__ = "0.1.0"
