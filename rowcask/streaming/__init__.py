"""Backup and restore of streaming data.

Each job returns a ``DataStreamWriter`` with its sink and checkpoint configured; the caller sets the
trigger. A job restarted on the same folder resumes from its checkpoint.
"""
