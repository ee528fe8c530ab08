"""DataFrame transformations for files, parsed documents, change feeds and assistants."""
