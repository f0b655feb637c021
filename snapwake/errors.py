"""Exceptions that callers can catch and handle."""

from pyspark.sql import DataFrame


class SnapwakeError(Exception):
    """Base class for all errors raised by this library."""


class ConfigError(SnapwakeError):
    """A configuration is unreadable or invalid."""


class ExtractError(SnapwakeError):
    """An extract does not match its feed's configuration."""


class StateError(SnapwakeError):
    """A stored table does not meet an operation's preconditions."""


class OutputExistsError(SnapwakeError):
    """Publishing would overwrite the output of an earlier run."""


class DuplicateKeyError(SnapwakeError):
    """A run was rejected because of duplicate keys; `report` lists them."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class ReplicaMismatchError(SnapwakeError):
    """A replica does not match its source; `report` lists the mismatched rows."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report
