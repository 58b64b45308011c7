"""Restore tables from backups."""
