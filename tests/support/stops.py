"""Fault injection helpers that crash a job just before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from clickdex.sources import filesystem


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def _inject_crash(after_commit: bool) -> Iterator[None]:
    create_marker = filesystem.create_marker

    def crash(*args) -> None:
        if after_commit:
            create_marker(*args)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(filesystem, "create_marker", crash)
        yield


def stopping_before_commit():
    """Inject and expect a crash when the block's first commit is written but not yet published."""
    return _inject_crash(after_commit=False)


def stopping_after_commit():
    """Inject and expect a crash right after the block's first commit is published."""
    return _inject_crash(after_commit=True)
