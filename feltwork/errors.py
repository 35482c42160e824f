"""Exceptions raised for input that the library cannot process."""


class FeltworkError(Exception):
    """Base class for feltwork exceptions."""


class MissingInputError(FeltworkError):
    """A required input table or directory does not exist."""


class SchemaError(FeltworkError):
    """A declared column is missing from a table or has the wrong type."""


class RejectedRecordError(FeltworkError):
    """A job in strict mode encountered a record that it would otherwise have quarantined."""


class TemplateError(FeltworkError):
    """A prompt template is unknown or has a placeholder that the input cannot fill."""


class ConvergenceError(FeltworkError):
    """An iterative algorithm reached its iteration limit before converging to its tolerance."""
