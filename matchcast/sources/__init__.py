"""Typed readers and writers of the landed tables."""
