"""Helpers for injecting a failure mid-job and checking which files a restart rewrites."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pytest


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_at(owner, method, call):
    """Patch a method to fail on call number ``call`` (1-based) and assert that the block raises that failure."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise SimulatedFailure("stopped on purpose")
        return original_method(*args)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def data_files(folder, pattern="**"):
    """Return the set of part files. Spark names each file uniquely, so equal sets mean nothing was rewritten."""
    files = set(Path(folder).glob(f"{pattern}/part-*"))
    assert files
    return files
