"""Parsing and aggregation of polled metrics server replies."""
