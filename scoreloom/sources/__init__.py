"""Readers for tables, text files and databases."""
