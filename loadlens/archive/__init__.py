"""Archived CSV results, laid out as ``NAMESPACE/RUN/SEQUENCE/`` with two files per repetition."""
