"""Fault injection for simulating a job failure at a specific step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def dying_at(
    owner: object,
    name: str,
    when: Callable[..., bool] = lambda *args: True,
    after: bool = False,
) -> Iterator:
    """Patch `owner.name` to raise if its positional arguments satisfy `when`, and assert that the block fails.

    If `after` is true, the original call completes before the error is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated failure")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated failure"
    ):
        yield
