"""Typed readers for raw feeds and stored tables, and the sinks that write them."""
