"""Exceptions raised by rowcask."""


class RowcaskError(Exception):
    """Base class for all rowcask exceptions."""


class OptionError(RowcaskError, ValueError):
    """An option is missing, out of range or conflicts with another. Nothing was written."""


class EmptySelectionError(OptionError):
    """The selection matches no table that can be dumped."""


class KeylessTableError(RowcaskError):
    """A table has no chunk key and the keyless policy is ``error``."""


class IncompleteDumpError(RowcaskError):
    """A folder contains no dump, or the dump is incomplete."""


class IntegrityError(RowcaskError):
    """Data does not match its plan, snapshot or manifest."""


class DatabaseError(RowcaskError):
    """A relational database is unreachable or has rejected a statement."""
