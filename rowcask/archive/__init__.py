"""Audit and recover legacy backups, which may be corrupt and have no manifest.

The input is a DataFrame with one row per line of backup text: ``folder`` (the backup name),
``file_name``, ``line_no`` and ``line``. All operations count duplicate input rows only once.
"""
