"""Structured Streaming jobs: change topics into bronze, and bronze into silver and gold."""
