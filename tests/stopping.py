"""Fault injection that aborts a job at a chosen step without cleanup, like a killed process."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash just before or after a method's nth call and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
