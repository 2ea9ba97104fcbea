"""Generic DataFrame transformations with no credit-specific logic."""
