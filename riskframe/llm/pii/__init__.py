"""Detect and redact personal data (PII) using regex patterns, plus a trained tagger for what the patterns miss."""
