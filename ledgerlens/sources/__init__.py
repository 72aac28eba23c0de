"""Readers and writers for the order table, the append-only logs, reports and models."""
