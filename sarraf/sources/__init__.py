"""Readers: raw market tables with declared schemas, and landed payloads."""
