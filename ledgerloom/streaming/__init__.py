"""Incremental (Structured Streaming) jobs and the late-arrival report."""
