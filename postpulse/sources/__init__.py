"""Readers and writers: landed tables, topics and scored CSV exports."""
