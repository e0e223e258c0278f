"""Fault injection helpers that crash a job immediately before or after a table commit."""

import itertools
from unittest import mock

from plumbline.sources.warehouse import Table


class Stop(Exception):
    """Raised to simulate a process crash."""


def stopping_before_commit(name: str, after: int = 0):
    """Return a patch that allows `after` commits to table `name`, then crashes between the next write and its commit."""
    return _inject_commit_failure(name, after, commit_first=False)


def stopping_after_commit(name: str, after: int = 0):
    """Return a patch that allows `after` commits to table `name`, then applies the next but crashes before it returns."""
    return _inject_commit_failure(name, after, commit_first=True)


def _inject_commit_failure(name: str, after: int, commit_first: bool):
    original_commit = Table.commit
    commit_counter = itertools.count()

    def failing_commit(table, *args):
        should_fail = table.name == name and next(commit_counter) >= after
        if commit_first or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise Stop(name)

    return mock.patch.object(Table, "commit", failing_commit)
