"""Exceptions that callers are expected to handle."""


class LanewiseError(RuntimeError):
    """Base class for data errors. The message describes the problem."""


class FeedRefusedError(LanewiseError):
    """A collector responded with an error status or an HTML page."""


class EmptyBatchError(LanewiseError):
    """A batch that must contain rows is empty."""


class LoadError(LanewiseError):
    """A load was rejected before it was published; readers still see the last successful load."""


class ValueTooLongError(LoadError):
    """A string value exceeds the declared length of its column."""


class CountMismatchError(LoadError):
    """The row count in storage does not match the number of rows written."""


class ConcurrentLoadError(LoadError):
    """Another load of the same layer was published after this one started."""


class MissingTableError(LanewiseError):
    """A required table is missing or has never been published."""
