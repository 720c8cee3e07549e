"""Exceptions raised by daytally jobs."""


class DaytallyError(Exception):
    """Base exception for a rejected or failed job. The message gives the reason."""


class InvalidArgumentError(DaytallyError):
    """An argument, such as a date or a table name, is invalid."""


class NotFoundError(DaytallyError):
    """The table or version does not exist."""


class SchemaMismatchError(DaytallyError):
    """The data lacks the columns or types that a table or job requires."""


class WriteRejectedError(DaytallyError):
    """The write was rejected and the table is unchanged."""


class ConcurrentWriteError(DaytallyError):
    """Another writer committed first. Reopen the table and retry the job."""


class CorruptTableError(DaytallyError):
    """Data files were added or removed outside a table commit."""


class RunFailedError(DaytallyError):
    """A task in a run has exhausted its retries."""


class LineageCycleError(DaytallyError):
    """Snapshots name each other as ancestors."""
