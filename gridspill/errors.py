"""Exception types that let a scheduler distinguish between failure modes."""


class NoDataError(RuntimeError):
    """A feed has no usable data in the requested range. Raised before any table is modified."""


class BadPayloadError(RuntimeError):
    """A weather response cannot be flattened. Raised in strict mode."""


class TableNotFoundError(LookupError):
    """No table has been published under the requested name."""


class SchemaMismatchError(ValueError):
    """The data is missing required columns or does not match the target table's schema."""


class UnknownWriteModeError(ValueError):
    """The write mode is neither replace nor append. Raised before anything is written."""


class ConcurrentWriteError(RuntimeError):
    """Another job published the table while this one was writing it."""


class LostCheckpointError(RuntimeError):
    """A stream's checkpoint is new or behind its table, so the files already processed cannot be determined."""


class RunStopped(RuntimeError):
    """A restartable job was asked to stop. Completed work is preserved, and the next run resumes from there."""
