"""Fault injection helpers that simulate a process crash at a chosen commit or at the end of a task."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sensorlake import Settings
from sensorlake.sources.journal import CommitLog

FAILURE_POINTS = ("before", "after")


@contextmanager
def dying(moment: str, table_name: str, spared: int = 0) -> Iterator[None]:
    """Inject a failure ``"before"`` or ``"after"`` a commit to ``table_name`` and assert that the block raises it.

    The first ``spared`` commits are allowed to succeed.
    """
    original_publish = CommitLog.publish
    commit_counter = count()

    def failing_publish(
        commit_log: CommitLog, staging_path: str, version: int, metadata: dict
    ) -> bool:
        is_target_table = commit_log.path.removesuffix("/_upkeep/versions").endswith(
            f"/{table_name}"
        )
        should_fail = (
            is_target_table
            and metadata.get("folders") != []
            and next(commit_counter) >= spared
        )
        committed = (not should_fail or moment == "after") and original_publish(
            commit_log, staging_path, version, metadata
        )
        if should_fail:
            raise OSError("staged failure")
        return committed

    with patch.object(CommitLog, "publish", failing_publish), pytest.raises(
        Exception, match="staged failure"
    ):
        yield


def delete_last_commit(settings: Settings, job: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink wrote the last batch."""
    last_commit = max(
        Path(settings.checkpoint(job), "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt fails after emitting all its rows, forcing a retry."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged failure")

    return df.mapInArrow(yield_then_fail, df.schema)
