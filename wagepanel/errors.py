"""Input errors that abort a job before it writes any output."""


class InputError(ValueError):
    """Base class for errors caused by invalid input."""


class MissingTableError(InputError):
    """A wave, lookup table or upstream job output was not found at the expected path."""


class StaleTableError(InputError):
    """A stored table was built from raw waves that differ from the current ones."""


class MissingColumnsError(InputError):
    """A person file is missing required columns."""


class UnknownPeriodError(InputError):
    """A person file's declared period is not in the registry."""


class UnsupportedFormatError(InputError):
    """No reader supports the file's format."""


class MalformedFileError(InputError):
    """A file's record boundaries are ambiguous, so parsing would drop rows or add spurious ones."""


class NoTrainingRowsError(InputError):
    """The training set is empty."""


class NotConvergedError(InputError):
    """Model fitting did not converge within the iteration limit."""


class LostCheckpointError(InputError):
    """A stream would restart from scratch and write to a table that already contains its output."""
