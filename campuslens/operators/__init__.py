"""Reusable DataFrame-to-DataFrame steps: filters, joins, folds and aggregates."""
