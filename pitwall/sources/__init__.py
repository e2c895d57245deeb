"""Readers for the stored tables and for uploaded files."""
