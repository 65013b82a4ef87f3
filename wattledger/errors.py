"""Exception type for errors that the caller can fix."""


class InputError(ValueError):
    """Raised when a job's input or parameter is missing or invalid."""
