"""Readers and writers for logs, uploads, lookups, the archive and partitioned tables."""
