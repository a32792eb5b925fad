"""Exceptions caused by the data rather than by the code or the cluster."""


class DataError(ValueError):
    """The data cannot be loaded or published in its current state."""


class RejectedInputError(DataError):
    """A delivery or run folder failed validation, and none of its data was written."""


class MalformedTimestampError(DataError):
    """A strict staging build found unparseable date or timestamp strings."""


class DataTestError(DataError):
    """A warehouse build completed, but data tests failed."""


class StaleSourceError(DataError):
    """The time since a source was last loaded exceeds its freshness threshold."""


class SourceRewrittenError(DataError):
    """A streaming source was rewritten, which would cause rows to be double-counted."""


class IncompleteWriteError(DataError):
    """An unfinished overwrite may have left a table inconsistent; the job must be rerun."""


class MartWriteError(DataError):
    """A warehouse build failed to write a mart. The last good version remains published."""
