"""Simulate a job crash by injecting a failure at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


class InjectedFailure(Exception):
    """The arranged stop."""


@contextmanager
def stopped_at(
    target: object, method_name: str, when: str = "before", call: int = 1
) -> Iterator[None]:
    """Inject a failure `before` or `after` the nth call to a method of `target`, and expect the block to raise."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if when == "after":
            original(*args, **kwargs)
        raise InjectedFailure("arranged stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="arranged stop"
    ):
        patch.setattr(target, method_name, failing_wrapper)
        yield
