"""Exceptions that jobs raise instead of writing incorrect data."""


class TapehouseError(Exception):
    """Base class for all library-specific exceptions."""


class MissingInputError(TapehouseError):
    """A required file, directory or table does not exist or contains no readable data."""


class MissingColumnError(TapehouseError):
    """An input is missing a required column."""


class DataTestError(TapehouseError):
    """A newly built table failed a data test and was not published."""


class ConcurrentWriteError(TapehouseError):
    """Another job wrote or began writing to the same table, so this write was not published."""


class ConfigurationError(TapehouseError):
    """The session or path configuration is not supported by the job."""
