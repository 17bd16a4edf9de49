"""Exceptions for user-actionable errors."""


class MotivemapError(Exception):
    """Base class of the errors raised by this package."""


class SchemaError(MotivemapError):
    """An input column is missing or has the wrong type."""


class MissingTableError(MotivemapError):
    """A table does not exist or was only partially written."""


class DuplicateKeyError(MotivemapError):
    """A write would produce a table with duplicate primary keys."""


class ConfigurationError(MotivemapError):
    """A setting or rule is missing or invalid."""


class ConvergenceError(MotivemapError):
    """An algorithm did not converge within its iteration limit."""
