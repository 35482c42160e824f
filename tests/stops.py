"""Fault injection helpers that simulate a machine failure at a chosen point in a job."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from feltwork.sources.tables import Table


@contextmanager
def stopping_before(table_name: str, skip: int = 0):
    """Fail the enclosed job just before it writes to ``table_name``, after allowing ``skip`` writes to that table."""
    original_write, allowed_writes = Table._write, []

    def failing_write(self, *args):
        if self.path.endswith(f"/{table_name}"):
            if len(allowed_writes) == skip:
                raise RuntimeError("stopped on purpose")
            allowed_writes.append(self.path)
        original_write(self, *args)

    with mock.patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def delete_last_commit(table_dir: str, stream_name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch was written but before Spark committed it."""
    commits_dir = Path(table_dir, "_checkpoints", stream_name, "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
