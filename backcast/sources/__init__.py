"""Readers for the input tables and for delivered files."""
