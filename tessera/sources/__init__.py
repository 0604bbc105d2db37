"""Readers for tables and raw text lines, and the sinks that write job results."""
