"""Custom exceptions raised by fitloom jobs."""


class FitloomError(Exception):
    """Base class for all fitloom exceptions."""


class InvalidLineError(FitloomError):
    """Raised when a load in strict mode encounters a malformed line."""

    def __init__(self, file_name: str, line_no: int, status: str) -> None:
        super().__init__(f"{file_name}: line {line_no} is invalid ({status})")
        self.file_name = file_name
        self.line_no = line_no
        self.status = status


class ModelTooLargeError(FitloomError):
    """Raised when a model or settings table is too large to broadcast."""
