"""A recoverable commit protocol for moving staged Parquet files into a table.

Overwriting Parquet in place deletes the old files before the new ones are committed, so a failed
merge would lose rows. Each change is therefore staged next to the table and moves through three
directories::

    _staging/<table>/drafts/<id>    write in progress; a failure leaves the table unchanged
    _staging/<table>/ready/<id>     fully staged; if the commit fails, the next writer completes it
    _staging/<table>/done/<id>      committed; contains the replaced partitions

Like a streaming checkpoint, this requires a file system with atomic rename and a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from tickwright.sources.folders import HadoopPath

# Subdirectories of a change: files to append, replacement partitions, and replaced partitions.
ADDED = "added"
REPLACING = "replacing"
_REPLACED = "replaced"


class BatchKey(NamedTuple):
    """Idempotency key for a writer's latest batch, so that a retry is not applied twice."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class StagingArea:
    """Stages and commits changes to a single table.

    Replaced files are deleted only if this instance wrote them. Others are retained under ``done``.
    """

    def __init__(self, table_dir: HadoopPath, partitioned: bool) -> None:
        self.folder = table_dir.parent / "_staging" / table_dir.name
        self._table = table_dir
        self._partitioned = partitioned
        self._own_files: dict[str, list[str]] = {}
        self._receipts: dict[str, HadoopPath | None] = {}

    def is_done(self, batch_key: BatchKey) -> bool:
        self.recover()
        return (self.folder / "done" / str(batch_key)).exists()

    def recover(self) -> None:
        """Complete any commit that was interrupted by a writer failure."""
        for change_id in (self.folder / "ready").child_names():
            self._move_in(change_id)

    @contextmanager
    def change(self, batch_key: BatchKey | None = None) -> Iterator[HadoopPath]:
        """Yield a draft directory and commit its contents if the ``with`` block succeeds."""
        self.recover()
        draft_dir = self.folder / "drafts" / uuid.uuid4().hex
        ready_dir = self.folder / "ready" / str(batch_key or draft_dir.name)
        draft_dir.make()
        try:
            yield draft_dir
            draft_dir.move_to(ready_dir)
        finally:
            draft_dir.remove()

        owns_replaced_files = True
        for source_dir, target_dir in self._partitions(ready_dir / REPLACING):
            owns_replaced_files &= target_dir.child_names() in (
                [],
                self._own_files.get(target_dir.name),
            )
            self._own_files[target_dir.name] = source_dir.child_names()
        done_dir = self._move_in(ready_dir.name)
        # A batch's directory is its commit marker, so retain it until the same writer's next batch.
        cleanup_dir = done_dir if owns_replaced_files else None
        if batch_key:
            cleanup_dir, self._receipts[batch_key.writer] = (
                self._receipts.get(batch_key.writer),
                cleanup_dir,
            )
        if cleanup_dir:
            cleanup_dir.remove()

    def _partitions(
        self, staging_dir: HadoopPath
    ) -> list[tuple[HadoopPath, HadoopPath]]:
        """Return (staged, target) paths per partition, or one pair for an unpartitioned table."""
        if self._partitioned:
            return [
                (staging_dir / name, self._table / name)
                for name in staging_dir.child_names()
            ]
        return [(staging_dir, self._table)] if staging_dir.exists() else []

    def _move_in(self, change_id: str) -> HadoopPath:
        ready_dir = self.folder / "ready" / change_id
        done_dir = self.folder / "done" / change_id
        for source_dir, target_dir in self._partitions(ready_dir / REPLACING):
            if target_dir.exists():
                target_dir.move_to(ready_dir / _REPLACED / target_dir.name)
            if source_dir.child_names():
                source_dir.move_to(target_dir)
        self._table.make()
        for source_dir, target_dir in self._partitions(ready_dir / ADDED):
            if not target_dir.exists():
                source_dir.move_to(target_dir)
            for file_name in source_dir.child_names():
                (source_dir / file_name).move_to(target_dir / file_name)
        ready_dir.move_to(done_dir)
        return done_dir
