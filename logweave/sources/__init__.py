"""Readers of the stored tables, with declared schemas."""
