"""Audits and cleaning for source tables that lack key constraints and store numbers as strings."""
