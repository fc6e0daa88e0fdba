"""Readers and writers for files, message topics, the catalog and shared scratch space."""
