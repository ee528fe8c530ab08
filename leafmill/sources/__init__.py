"""Data sources and sinks: input tables, file directories, stored tables and the shared working directory."""
