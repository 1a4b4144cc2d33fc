"""Reusable DataFrame operators: deduplication, key audits, ranking, running totals."""
