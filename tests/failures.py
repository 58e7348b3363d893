"""Fault injection helpers that fail a job at a specific table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """A made-up failure."""


@contextmanager
def interrupted(
    owner: type, method: str, table_name: str, after_write: bool
) -> Iterator[None]:
    """Inject a failure just before or after a table's ``method`` and expect the block to raise."""
    original = getattr(owner, method)

    def inject_failure(table, *args, **kwargs):
        if table.spec.name != table_name:
            return original(table, *args, **kwargs)
        if after_write:
            original(table, *args, **kwargs)
        raise InjectedFailure("interrupted on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises(Exception, match="interrupted on purpose"):
            yield
