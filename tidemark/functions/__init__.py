"""Column expressions: PII masking, timestamp parsing and JSON helpers."""
