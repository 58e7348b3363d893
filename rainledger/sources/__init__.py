"""Readers and writers for feeds, landing zones, input tables and the store."""
