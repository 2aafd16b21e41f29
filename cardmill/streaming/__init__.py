"""Structured Streaming jobs that process new files in the source tables.

Results are independent of arrival order and micro-batch boundaries.
"""
