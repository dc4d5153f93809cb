"""Readers for the raw tables and streams, and idempotent sinks."""
