"""Exceptions that abort a job before it writes incorrect data."""


class MigrationError(RuntimeError):
    """Base class for errors raised by this library."""


class DefaultMemberError(MigrationError):
    """Raised when a lookup table does not contain exactly one default row."""


class DuplicateKeyError(MigrationError):
    """Raised when a key that must be unique has duplicates."""
