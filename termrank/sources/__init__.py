"""Readers and writers: the folder of tables, file listings, raw lines, saved results, requests."""
