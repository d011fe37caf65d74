"""Readers and writers: declared-schema tables, CSV uploads, JSON request bodies and the analysis store."""
