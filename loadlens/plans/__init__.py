"""Experiment plans: planned runs, validation and remaining work."""
