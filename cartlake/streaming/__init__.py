"""Structured Streaming jobs that keep tables current between daily runs.

Changes can arrive weeks late and reviews months late. None may be dropped, so no job sets a
watermark. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
