"""Lightweight readers for binary formats that Spark expressions cannot parse. These run on executors."""
