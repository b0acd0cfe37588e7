"""Reusable, domain-agnostic DataFrame operations."""
