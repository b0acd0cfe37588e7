"""Vendor weather history, cleaned and filtered to served cities."""
