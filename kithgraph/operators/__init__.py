"""Reusable DataFrame transformations: skew-tolerant joins and scans, and graph
algorithms."""
