"""Exceptions raised for missing or invalid job input."""


class InputError(Exception):
    """Base class for input problems that prevent a job from running."""


class MissingInputError(InputError):
    """An input file or table is missing or was only partially written."""

    def __init__(self, path: str, needed_by: str | None = None):
        self.path = path
        self.needed_by = needed_by
        super().__init__(
            f"{needed_by or 'The job'} needs {path}, which is absent or incomplete"
        )


class MissingColumnsError(InputError):
    """A table is missing columns that a step requires."""

    def __init__(self, columns: list[str], needed_by: str):
        self.columns = columns
        super().__init__(f"{needed_by} needs the absent column(s) {', '.join(columns)}")


class InvalidModelError(InputError):
    """Saved scaler parameters or centres are incomplete or inconsistent."""


class TooFewRowsError(InputError):
    """The input has fewer rows or distinct points than requested."""
