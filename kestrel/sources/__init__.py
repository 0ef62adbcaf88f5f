"""Readers, writers, stream sources and keyed tables."""
