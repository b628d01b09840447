"""Readers with explicit schemas, and sinks that write tables safely."""
