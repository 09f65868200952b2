"""Lazy DataFrame transformations. Column names are parameters where useful."""
