"""Exceptions that fail a job before it makes decisions based on incomplete input."""


class InputError(ValueError):
    """An input is invalid for the requested job."""


class MissingColumnsError(InputError):
    """A table or file is missing a required column."""


class MalformedFileError(InputError):
    """A delimited file has an unterminated quote or a record with the wrong number of fields."""


class MissingSnapshotError(InputError):
    """A loan dump is missing.

    Unknown loan history passes the repayment rules, so continuing would let every borrower pass.
    """


class RunConflictError(InputError):
    """An output contains data from a different run, such as a stage run with other parameters."""
