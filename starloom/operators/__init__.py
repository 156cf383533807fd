"""Relational helpers, load modes and data-quality checks."""
