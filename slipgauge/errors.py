"""Exceptions that abort a job before it publishes invalid data."""


class InputError(ValueError):
    """A required input or column is missing."""


class AuditError(RuntimeError):
    """Newly written data failed an audit check and was not published."""
