"""Exceptions for problems with a job's data or paths."""


class StarlensError(Exception):
    """Base class for starlens errors."""


class MissingInputError(StarlensError):
    """A required table, file or setting is missing."""


class ConstraintError(StarlensError):
    """Written rows violate a table constraint."""


class ReconciliationError(StarlensError):
    """The written rows don't reconcile with the delivered input."""
