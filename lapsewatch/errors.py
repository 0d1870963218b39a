"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """Base class for errors caused by invalid input rather than by a bug."""


class SchemaError(InputError):
    """A required column is missing or has an incompatible type."""


class DataError(InputError):
    """The schema is valid but the data is not, such as a training set with only one class."""
