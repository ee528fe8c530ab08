"""Restartable Structured Streaming jobs. Each processes all available data and then returns."""
