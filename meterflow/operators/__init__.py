"""Composable DataFrame operators: filters, joins, aggregates, buckets, rankings."""

from meterflow.operators import aggregates, filters, joins, ranking

__all__ = ["aggregates", "filters", "joins", "ranking"]
