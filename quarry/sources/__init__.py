"""Scans of landed responses and payloads, and the catalog sinks."""
