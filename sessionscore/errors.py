"""Exceptions that tell an operator which input is missing and how to create it."""


class MissingInputError(FileNotFoundError):
    """Raised when a job's input file or table does not exist."""


class MissingModelError(MissingInputError):
    """Raised when a model version is missing its saved vectors or weights."""
