"""Typed readers and writers of the banking tables."""
