"""Declared source schemas, readers and publishing sinks."""
