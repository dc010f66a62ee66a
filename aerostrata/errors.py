"""Errors that abort a job before it modifies a published table."""

from collections.abc import Mapping


class LakeError(Exception):
    """Base class of the errors raised by this library."""


class EmptyInputError(LakeError):
    """An input is missing or has no usable rows."""


class HeaderError(LakeError):
    """A CSV header has a duplicate column name or is missing a required column."""


class ValidationError(LakeError):
    """Rows violate a rule with severity ``fail``; ``violations`` holds the row count per rule."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        summary = ", ".join(
            f"{name} in {row_count} row(s)" for name, row_count in violations.items()
        )
        super().__init__(f"nothing was published: {summary}")
