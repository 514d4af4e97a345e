"""Readers and writers: text, CSV, record files, topics, tables and services."""
