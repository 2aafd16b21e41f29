"""Exceptions raised by the jobs before they modify any target."""


class CardmillError(Exception):
    """Base class for non-retryable errors."""


class UnknownNameError(CardmillError):
    """No extract or source table has the requested name."""


class MissingDatasetError(CardmillError):
    """A source table doesn't exist, or a lake dataset hasn't been published for the run date."""


class StaleRunError(CardmillError):
    """The target has already been written for a later run date."""


class ColumnMismatchError(CardmillError):
    """The data is missing a column required by its reader or target, or has an unexpected column."""


class KeyPoolTooSmallError(CardmillError):
    """The key pool has fewer keys than there are rows to assign them to."""


class MalformedRowsError(CardmillError):
    """Unparseable values were found in strict mode."""
