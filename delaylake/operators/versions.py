"""Version identifiers that record which text model produced a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class VersionedCallable:
    """An enricher or embedder paired with its model version."""

    version: str
    function: Callable

    def __call__(self, texts):
        return self.function(texts)


def get_model_version(function: Callable) -> str:
    """Return the ``version`` of an enricher or embedder, falling back to its function or class name."""
    return getattr(function, "version", None) or getattr(
        function, "__name__", type(function).__name__
    )
