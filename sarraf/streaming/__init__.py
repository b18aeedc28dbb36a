"""Structured Streaming jobs over landed tables: boards, trades, index status and response triage."""
