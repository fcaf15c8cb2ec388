"""Fault injection for failing a job at a chosen point."""

from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


def fail_on_call(target, method_name, call_number, after=False):
    """Return a patch that raises InjectedFailure on the given call of a method, before or ``after`` it runs."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call_number:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure("stopped for the test")

    return patch.object(target, method_name, failing_wrapper)
