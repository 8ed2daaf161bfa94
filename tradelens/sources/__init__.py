"""Declared schemas, readers and writers, and shared storage."""
