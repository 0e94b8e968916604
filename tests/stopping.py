"""Fault injection that crashes a job after its data is written but before it is committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tillhouse.folders import Folder


@contextmanager
def stopped_at_commit(table: str, number: int = 1, *, just_after: bool = False):
    """Inject a failure at the table's `number`th commit in the block, or right after it if `just_after` is set."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_with_failure(folder, name, text):
        should_fail = f"/{table}/" in folder.uri and next(commit_counter) == number
        if just_after or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with patch.object(Folder, "create_text", create_text_with_failure), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
