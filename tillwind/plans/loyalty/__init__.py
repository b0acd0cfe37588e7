"""Loyalty member analytics: identity resolution, order activity and retention."""
