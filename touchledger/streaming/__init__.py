"""Structured Streaming jobs that incrementally update tables from impressions, logs and orders.

Data can arrive days late and must still be counted, so no job sets a watermark. Results are
independent of arrival order, batch size and restarts.
"""
