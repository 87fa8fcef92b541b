"""Fault injection that simulates a job crash at a specific table write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from feedlens.sources.tables import Table


@contextmanager
def stopped_at(table_name, after_write=False):
    """Inject and expect a failure just before or after the block's first commit to a table."""
    original_commit = Table._commit

    def commit_with_failure(table, *args):
        is_target = table.path.endswith(f"/{table_name}")
        if after_write or not is_target:
            original_commit(table, *args)
        if is_target:
            raise RuntimeError("stopped for the test")

    with patch.object(Table, "_commit", commit_with_failure), pytest.raises(
        Exception, match="for the test"
    ):
        yield
