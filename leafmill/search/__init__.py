"""Exact, approximate and keyword search over index entries."""
