"""Readers for the input tables, exchange-rate replies and delivered files."""
