"""Readers of the raw tables and of the files listed in them."""
