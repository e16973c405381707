"""Exceptions for job failures that the user can act on."""


class JobError(RuntimeError):
    """Raised when a job cannot continue. The message gives the reason."""


class MissingTableError(JobError):
    """Raised when a required table has not been delivered or built."""


class UnusableInputError(JobError):
    """Raised when an input exists but lacks the data the job requires."""
