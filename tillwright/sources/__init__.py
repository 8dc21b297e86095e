"""Readers and writers for the raw and curated zones: files, databases and message topics."""
