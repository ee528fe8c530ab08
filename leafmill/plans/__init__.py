"""Multi-step jobs that keep stored tables up to date."""
