"""Failure injection for simulating a crash at a chosen step of a job."""

from contextlib import contextmanager
from itertools import count

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def inject_failure(owner: object, function: str, call: int = 1):
    """Patch a class or module function to raise in place of its n-th call, and assert the block fails with that error."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, function, fail_on_nth_call)
        yield
