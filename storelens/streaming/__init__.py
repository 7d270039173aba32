"""Streaming and incremental jobs over sale and claim loads."""

from storelens.streaming.jobs import (
    incremental_store_month_revenue,
    stream_claims_by_status_month,
    stream_country_daily_claims,
    stream_daily_store_units,
    stream_ingest_sales,
    stream_upsert_claims,
)

__all__ = [
    "incremental_store_month_revenue", "stream_claims_by_status_month",
    "stream_country_daily_claims", "stream_daily_store_units", "stream_ingest_sales",
    "stream_upsert_claims",
]
