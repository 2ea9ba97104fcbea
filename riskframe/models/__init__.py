"""Fit, validate and explain models with MLlib. This package contains no credit-specific logic."""
