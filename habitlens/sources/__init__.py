"""Readers and writers for stored tables, raw text files and job outputs."""
