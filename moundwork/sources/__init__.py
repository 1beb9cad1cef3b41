"""Readers for stored tables, raw feed responses and archived detail files."""
