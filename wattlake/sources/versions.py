"""Atomic replacement of a folder's contents, without deleting any files.

Spark's overwrite mode deletes the old files before the new ones are in place, so an interrupted
job loses data. Instead, every write goes to a new subfolder and becomes visible only once a small
commit file references it::

    <path>/v00000002-4f1c.../part-*.parquet
    <path>/_commits/00000002.json

Readers use the latest commit. An interrupted write leaves an orphaned subfolder that they ignore.
"""

import bisect
import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wattlake.errors import ConcurrentWriteError
from wattlake.sources.paths import resolve_hadoop_path


@dataclass(frozen=True)
class Version:
    """A committed version and its subfolder (``None`` if empty). Version 0 means no commits."""

    number: int = 0
    subfolder: str | None = None

    def next_subfolder(self) -> str:
        """Generate a subfolder name for the next version, unique to this write attempt."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"


class VersionedFolder:
    """A single-writer versioned folder on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._files, self._root = resolve_hadoop_path(spark, self.path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)

    def current(self) -> Version:
        """Find the latest committed version by exponential search, as numbers are contiguous."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._commit_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return Version()
        latest_number = (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        with closing(self._files.open(self._commit_file(latest_number))) as stream:
            return Version(**json.loads(bytes(stream.readAllBytes())))

    def commit(self, base_version: Version, subfolder: str | None) -> None:
        """Commit a subfolder as the version after ``base_version``; fail on a write conflict."""
        number = base_version.number + 1
        staging_path = self._at(f"_commits/{uuid.uuid4().hex}.draft")
        with closing(self._files.create(staging_path, False)) as stream:
            stream.write(
                json.dumps({"number": number, "subfolder": subfolder}).encode()
            )
        commit_path = self._commit_file(number)
        if self._files.exists(commit_path) or not self._files.rename(
            staging_path, commit_path
        ):
            raise ConcurrentWriteError(f"{self.path} already has a version {number}")

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a path to write to and, on success, commit it as the folder's entire contents."""
        base_version = self.current()
        subfolder = base_version.next_subfolder()
        yield f"{self.path}/{subfolder}"
        self.commit(base_version, subfolder)

    def contents(self) -> str:
        """Return the path committed by the last successful ``replacing`` block."""
        if not (subfolder := self.current().subfolder):
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return f"{self.path}/{subfolder}"

    def _commit_file(self, number: int):
        return self._at(f"_commits/{number:08d}.json")

    def _at(self, relative_path: str):
        return self._root.suffix(f"/{relative_path}")
