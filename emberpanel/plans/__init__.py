"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Jobs read the landed tables of the folder, build (or reuse) stage tables and
compose operators. DuckDB reference SQL for a job sits beside it as a constant
named after what it computes.
"""
