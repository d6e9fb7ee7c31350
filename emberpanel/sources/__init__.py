"""Readers for the landed tables and the stage-table store."""
