"""Readers and writers: fixed-schema raw tables, headed CSV files and the SQL warehouse."""
