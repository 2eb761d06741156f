"""Exceptions raised by clickrank jobs."""


class SchemaError(ValueError):
    """A required column is missing or has an unsupported type."""


class NotConverged(RuntimeError):
    """An iterative fit reached its iteration limit before converging."""


class NotEnoughData(ValueError):
    """There is not enough data to compute the requested estimate or fit the model."""
