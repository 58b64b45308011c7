"""Dump sources and point-in-time snapshots of their tables."""
