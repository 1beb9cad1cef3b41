"""Lazy DataFrame transformations. Nothing here reads or writes files."""
