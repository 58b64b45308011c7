"""Dump planning: chunk key selection, chunk boundaries and size estimation."""
