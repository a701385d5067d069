"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because prices can arrive months late and must still be processed. Jobs
with per-fund, per-client, monthly or hourly state use Spark's state store. Jobs that need the full
daily price history instead look up the few rows affected by each batch in their own stored table.
"""
