"""Fault injection helpers for simulating a job crash at a specific commit."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch

from cartquote.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_at_commit(commit_number: int, after: bool = False) -> AbstractContextManager:
    """Simulate a crash just before, or just after, the given commit (1-based) is published."""
    original_publish = files.publish_text
    commit_counter = count(1)

    def publish_or_crash(*args):
        should_crash = next(commit_counter) == commit_number
        if after or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    return patch.object(files, "publish_text", publish_or_crash)
