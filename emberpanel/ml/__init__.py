"""Spark ML jobs: tree ensembles, calibration, model choice, attribution."""
