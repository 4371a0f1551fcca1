"""Binary files that tasks write and read on the cluster's shared storage."""

from __future__ import annotations

import posixpath

from pyspark import TaskContext

from logrules.sources.storage import located


def own_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` for this task attempt alone, so a repeated or speculative task never meets another's file."""
    task = TaskContext.get()
    store, path = located(folder)
    store.create_dir(path, recursive=True)
    return posixpath.join(folder, f"part-{task.partitionId():06d}-{task.taskAttemptId()}{suffix}")
