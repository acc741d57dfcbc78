"""Exceptions raised by jobs on invalid input."""


class PodiumError(ValueError):
    """Base class for errors with user-facing messages."""


class DataError(PodiumError):
    """The input data does not meet the job's requirements."""


class ModelError(PodiumError):
    """A model cannot be trained, loaded or applied as requested."""


class LocationError(PodiumError):
    """A path does not exist or is not a permitted output location."""
