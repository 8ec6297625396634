"""Readers and writers for tables, models and reports."""
