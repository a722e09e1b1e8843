"""Readers for source tables and directories of raw files."""
