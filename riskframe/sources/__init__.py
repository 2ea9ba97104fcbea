"""Readers and writers for input tables, CSV deliveries, exports and crash-safe outputs."""
