"""User-facing exceptions for missing or invalid job input."""


class InputError(Exception):
    """The job cannot run with the given input."""


class MissingInputError(InputError, FileNotFoundError):
    """A required table, directory or saved model does not exist."""


class SchemaError(InputError, ValueError):
    """The input has a missing column, a type mismatch or a duplicate column name."""


class NoTrainingDataError(InputError, ValueError):
    """No listings are available for model training."""
