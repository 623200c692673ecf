"""Readers: tables, files, message topics and databases."""
