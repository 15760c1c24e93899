"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from unittest import mock

import pytest

from nearshelf.sources import files

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping_at(target, attribute, after=False):
    """Patch ``target.attribute`` to raise and assert that the block fails with that error.

    If ``after`` is true, the original call completes before the error is raised.
    """
    original = getattr(target, attribute)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(target, attribute, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def stopping_before_commit():
    """Inject a failure after a version's tables are written but before its commit marker is."""
    return stopping_at(files, "create_json")


def stopping_after_commit():
    """Inject a failure after a version becomes visible but before the commit returns."""
    return stopping_at(files, "create_json", after=True)
