"""Structured Streaming versions of the batch jobs.

Data can arrive months late, so no stream uses a watermark or drops late rows. Each job takes a streaming
DataFrame from any source and a table store, and returns the running query.
"""
