"""Readers for the raw inputs: tables, JSON lines, ORC by position, dictionaries, topics, JDBC."""
