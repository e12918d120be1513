"""Fault injection for testing job recovery at commit boundaries."""

from contextlib import contextmanager
from unittest import mock

from courtlab.sources.store import Store


def inject_commit_failure(published):
    """Fail each commit once its tables are written: after publishing if ``published``, else before."""
    original_commit = Store.commit

    @contextmanager
    def failing_commit(store, number=None):
        with original_commit(store, number) as commit:
            yield commit
            if not published:
                raise RuntimeError("made-up stop")
        raise RuntimeError("made-up stop")

    return mock.patch.object(Store, "commit", failing_commit)
