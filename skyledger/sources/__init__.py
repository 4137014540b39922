"""Readers and writers for landed data, stored tables, ledgers, standalone files and databases."""
