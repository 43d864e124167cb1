"""Domain-independent column expressions and utilities."""
