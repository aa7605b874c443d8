"""Input validation errors."""

from __future__ import annotations

from collections.abc import Collection, Iterable


class InputError(ValueError):
    """An input table is missing or does not match its declared format or schema."""


def require_columns(
    path: str, actual_columns: Collection[str], required_columns: Iterable[str]
) -> None:
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise InputError(
            f"{path} lacks the column(s) {', '.join(missing)}; it has: {', '.join(actual_columns) or 'none'}"
        )
