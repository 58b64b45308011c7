"""Prepare language model training data from a corpus.

Per-document operators are column functions and require no shuffle or join. Cross-document
operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignore
any others. Documents are always loaded in full, so each one must fit in a task's memory along
with a few dozen bytes of working memory per character.

No other part of the library imports this package.
"""
