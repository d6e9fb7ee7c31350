"""DataFrame operators: spatial joins, panels, splits, metrics, risk sorting, quality reports."""
