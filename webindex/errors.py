"""Exceptions raised by the library."""


class WebIndexError(Exception):
    """Base class for all webindex exceptions."""


class OptionError(WebIndexError, ValueError):
    """A job received an invalid option value."""


class SchemaError(WebIndexError):
    """A table is missing a declared column, or a column has the wrong type."""


class LocationError(WebIndexError):
    """A path has no readable table or is not a valid output location."""


class ResumeError(WebIndexError):
    """A job's saved state is incompatible with the requested run."""


class ConvergenceError(WebIndexError):
    """An iterative job did not converge within the iteration limit."""
