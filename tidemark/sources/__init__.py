"""Readers for the raw inputs: change topics, tables, partner APIs and file drops."""
