"""Readers and writers: declared table schemas, landed API responses, CSV and JSON files."""
