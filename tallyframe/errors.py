"""User-facing exceptions for invalid job input."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when the input cannot be processed as is."""


class MissingInputError(InputError):
    """Raised when an input path does not exist."""

    def __init__(self, *paths: str) -> None:
        super().__init__(f"Input not found: {', '.join(paths)}")


class MissingColumnsError(InputError):
    """Raised when a table or file is missing required columns."""

    def __init__(self, names: Iterable[str]) -> None:
        self.names = sorted(names)
        super().__init__(f"Required columns are missing: {', '.join(self.names)}")


class UnknownLabelsError(InputError):
    """Raised when a label column has ``count`` unknown values. The table at ``path`` lists them."""

    def __init__(
        self, sample_labels: Iterable[str | None], count: int, path: str
    ) -> None:
        self.labels = list(sample_labels)
        self.count = count
        self.path = path
        super().__init__(
            f"{count} unknown labels, all listed in {path}; the first: {self.labels}"
        )


class TooManyLevelsError(InputError):
    """Raised when a low-cardinality column, such as a class label, has too many distinct values."""
