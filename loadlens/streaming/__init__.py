"""Structured Streaming jobs that incrementally compute the same metrics as the batch jobs.

Each job takes streaming DataFrames from any source and returns writers that are ready to start.
"""
