"""Exception types that job callers can handle separately."""


class SourceFormatError(ValueError):
    """A source does not match the expected layout or schema."""


class ConcurrentWriteError(RuntimeError):
    """Another writer changed a table between this writer's read and its commit."""


class BadKeyError(ValueError):
    """A primary key is null or duplicated."""
