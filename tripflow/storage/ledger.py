"""Manifests that track the integrity and lineage of stage outputs by month partition."""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

from tripflow.storage.files import Journal


class StageManifest:
    """The manifest of a stage's output, with one entry per source file month or a single ``files.UNPARTITIONED`` entry.

    Each entry holds the partition's input fingerprint (``read``), its output fingerprint (``files``) and a ``version``
    that downstream stages use to detect data changes. ``list_files`` returns each partition's current fingerprint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        list_files: Callable[[], Mapping[str, str]],
    ):
        self._journal = Journal(spark, folder)
        self._list_files = cache(list_files)

    @property
    def has_run(self) -> bool:
        """Whether the stage has completed at least once."""
        return bool(self._journal)

    @property
    def receipts(self) -> dict[str, dict]:
        """The latest manifest entry for each partition."""
        return self._journal[-1]["parts"] if self._journal else {}

    @property
    def notes(self) -> dict:
        """Additional metadata stored with the latest commit."""
        return self._journal[-1]["notes"] if self._journal else {}

    def stored(self) -> Mapping[str, str]:
        """Return the fingerprint of each partition that has files, cached until a ``writing`` block exits."""
        return self._list_files()

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Wrap a write to the output, invalidating the cached fingerprints on exit."""
        try:
            yield
        finally:
            self._list_files.cache_clear()

    def intact(self) -> set[str]:
        """Return the partitions whose files match the manifest."""
        return {
            partition
            for partition, entry in self.receipts.items()
            if entry["files"] == self.stored().get(partition)
        }

    def broken(self) -> set[str]:
        """Return the partitions that are incomplete, corrupted or externally written."""
        return {*self.stored(), *self.receipts} - self.intact()

    def stale(self, input_fingerprints: Mapping[str, str]) -> set[str]:
        """Return the partitions to rebuild because their files or inputs do not match the manifest."""
        recorded = {
            partition: entry["read"] for partition, entry in self.receipts.items()
        }
        return self.broken() | {
            p
            for p in {*input_fingerprints, *recorded}
            if recorded.get(p) != input_fingerprints.get(p)
        }

    def versions(self) -> dict[str, str]:
        """Return the version of each partition."""
        return {
            partition: entry["version"]
            for partition, entry in sorted(self.receipts.items())
        }

    def sign(
        self,
        input_fingerprints: Mapping[str, str | None],
        same_rows: Collection[str] = (),
        **metadata: object
    ) -> None:
        """Commit the given partitions to the manifest. Those in ``same_rows`` keep their version."""
        self._append(
            self.receipts, input_fingerprints, same_rows, self.notes | metadata
        )

    def sign_all(self, input_fingerprints: Mapping[str, str]) -> None:
        """Commit a full overwrite of the output, resetting all entries and metadata."""
        self._append(
            {}, dict.fromkeys(self.stored()) | dict(input_fingerprints), (), {}
        )

    def _append(
        self,
        existing_entries: dict,
        input_fingerprints: Mapping,
        same_rows: Collection[str],
        metadata: dict,
    ) -> None:
        def build_entry(partition: str) -> dict:
            version = (
                existing_entries[partition]["version"]
                if partition in same_rows
                else uuid.uuid4().hex[:12]
            )
            return {
                "read": input_fingerprints[partition],
                "files": self.stored().get(partition),
                "version": version,
            }

        self._journal.append(
            {
                "parts": existing_entries
                | {p: build_entry(p) for p in input_fingerprints},
                "notes": metadata,
            }
        )
