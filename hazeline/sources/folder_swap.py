"""Crash-safe folder replacement that uses renames, so new data is written only once."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hazeline import storage


@dataclass(frozen=True)
class FolderSwap:
    """All-or-nothing replacement of `root` or some of its subfolders. Assumes a single writer.

    New data is fully written to ``<root>.staged`` first. The existing folders are then moved to
    ``<root>.replaced`` as a backup, and the staged ones are moved into place. If the job fails
    during these moves, the next writer completes them before it does anything else.
    """

    spark: SparkSession
    root: str

    def replace(self, write_fn: Callable[[str], Iterable[str]]) -> None:
        """Stage new data with `write_fn`, then swap it into place.

        `write_fn` populates a staging folder laid out like `root` and returns the folders to
        replace, where ``""`` means all of `root`. A returned folder it did not write is emptied.
        """
        self.recover()
        stage = storage.ManagedFolder(self.spark, self._beside("staged"))
        try:
            folders = list(write_fn(f"{stage.path}/new"))
        except Exception:
            stage.remove()
            raise
        self._commit(stage, folders)

    def recover(self) -> None:
        """Complete any swaps committed by an earlier run.

        Their staging folders are marked as recovered and left for manual cleanup.
        """
        for stage in self.unfinished():
            self._publish(stage, storage.read_json(self.spark, f"{stage}/folders.json"))
            storage.make_folder(self.spark, f"{stage}/recovered")

    def unfinished(self) -> list[str]:
        """Return the staging folders that are committed but may not be fully published."""
        parent = self._beside("staged")
        stages = (
            f"{parent}/{name}" for name in storage.list_subfolders(self.spark, parent)
        )
        markers = {
            stage: storage.list_subfolders(self.spark, stage) for stage in stages
        }
        return [
            stage
            for stage, names in markers.items()
            if "ready" in names and "recovered" not in names
        ]

    def _commit(self, stage: storage.ManagedFolder, folders: list[str]) -> None:
        storage.write_json(self.spark, f"{stage.path}/folders.json", folders)
        storage.make_folder(self.spark, f"{stage.path}/ready")
        self._publish(stage.path, folders)
        stage.remove(first="ready")

    def _publish(self, stage: str, folders: list[str]) -> None:
        if not storage.exists(self.spark, f"{stage}/vacated"):
            self._move(
                folders, self.root, f"{self._beside('replaced')}/{uuid.uuid4().hex}"
            )
            storage.make_folder(self.spark, f"{stage}/vacated")
        self._move(folders, f"{stage}/new", self.root)

    def _move(self, folders: list[str], source: str, target: str) -> None:
        for folder in folders:
            storage.move(
                self.spark,
                *(f"{base}/{folder}".rstrip("/") for base in (source, target)),
            )

    def _beside(self, suffix: str) -> str:
        return f"{self.root.rstrip('/')}.{suffix}"
