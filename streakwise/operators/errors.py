"""Errors raised by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class MissingColumnsError(ValueError):
    """Required columns are absent; ``missing`` lists every one of them."""

    def __init__(self, missing: Sequence[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} lacks required columns: {', '.join(self.missing)}")


def require_columns(columns: Iterable[str], required: Sequence[str], where: str = "input") -> None:
    """Raise MissingColumnsError naming every name of ``required`` not in ``columns``."""
    present = set(columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing, where)
