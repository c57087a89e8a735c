"""Exceptions raised by lake jobs."""


class LakeError(Exception):
    """Base class for all exceptions that this library raises explicitly."""


class InvalidBatchPathError(LakeError):
    """A Bronze path violates the batch naming convention."""


class DataQualityError(LakeError):
    """A data quality check failed."""


class OutcomeRejectedError(LakeError):
    """The ledger rejected an outcome because its attempt is unknown or already finalized."""


class UnreadableBatchError(LakeError):
    """A batch is missing, is only partially written, or cannot be opened."""
