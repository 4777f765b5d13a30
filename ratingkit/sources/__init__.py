"""Readers and writers: the four rating tables, raw lines and text triples."""
