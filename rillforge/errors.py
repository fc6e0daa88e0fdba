"""Exceptions for expected job failures, with operator-facing messages."""


class JobError(Exception):
    """Base class for expected job failures."""


class SourceNotFound(JobError):
    """An input table, file or topic does not exist."""


class UnreadableSource(JobError):
    """An input exists but is not in the expected format."""


class InvalidArgument(JobError):
    """A job argument is invalid for the given input."""


class OutputExists(JobError):
    """The output path already exists. Jobs never overwrite data they did not write."""


class SchemaMismatch(JobError):
    """An input or published table does not match the expected schema."""


class NotEnoughRows(JobError):
    """Too few valid rows remain for training or reporting."""


class TooManyCategories(JobError):
    """The cardinality of the categorical columns exceeds what the model supports."""


class UnderdeterminedFit(JobError):
    """The training data does not determine a unique set of coefficients."""


class ModelNotFound(JobError):
    """The model store has no complete version of the requested model."""


class SharedFolderNotConfigured(JobError):
    """A cluster session has no shared directory configured that all executors can access."""
