"""Readers and writers: person files, deliveries, lookup tables and prepared tables."""
