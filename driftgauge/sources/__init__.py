"""Readers and writers for input tables, delivered files, the alert log and stored records."""
