"""Readers of landed tables and of SQL dump text."""
