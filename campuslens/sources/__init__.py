"""Readers for the system's exports and for the library's own stored tables."""
