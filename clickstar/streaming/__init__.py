"""Structured Streaming jobs over late deliveries."""

from clickstar.streaming.deliveries import (
    batch_totals_stream,
    delivery_stream,
    ingest_late_stream,
    monthly_sales_stream,
    running_totals,
)

__all__ = [
    "batch_totals_stream",
    "delivery_stream",
    "ingest_late_stream",
    "monthly_sales_stream",
    "running_totals",
]
