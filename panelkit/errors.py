"""Exceptions for data validation failures, as opposed to Spark runtime errors."""


class DataError(ValueError):
    """The input can't be processed; nothing was published."""


class MissingColumnError(DataError):
    """A required column was not found under any of its accepted names."""


class EmptyResultError(DataError):
    """A table that must contain rows would be empty."""
