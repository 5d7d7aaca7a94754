"""Structured Streaming counterparts of the batch jobs, reading from Parquet file sources.

Each function starts and returns a streaming query. All queries resume from their checkpoint on
restart. None uses a watermark, because transactions can arrive days late and must still be counted.
Streams that read Silver can consume the change feed published by :mod:`txnlake.plans.change_feed`.
"""
