"""Structured Streaming jobs whose results are unaffected by late or out-of-order data, batching or restarts."""
