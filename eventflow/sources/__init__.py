"""Readers for landed tables, text logs, topics and databases."""
