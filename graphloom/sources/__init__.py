"""Readers and writers: typed tables, landed text files, and text outputs."""
