"""Paths on any Spark-supported file system, and versioned outputs with atomic commits.

An output is a folder of versions ``v000001``, ``v000002`` and so on. The current version is the
highest one with a ``_COMPLETE`` commit marker. A rerun writes the next version, so a failure at any
point leaves the previous result intact.

The latest few committed versions are retained as *snapshots*, and data that no snapshot needs is
*unreachable*. A run deletes data it wrote once that data is unreachable, which bounds the storage
used by a stream or service that refreshes an output. It never deletes anything else.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.limits import RETAINED_VERSIONS

# Written last to commit a version. Spark's readers skip names that start with an underscore.
COMMIT_MARKER = "_COMPLETE"

_VERSION_GLOB = "v" + "[0-9]" * 6

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Folders created by this run and not yet deleted.
_CREATED_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A file or folder path. ``location / name`` returns a child path."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    def resolve(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def address(self) -> str:
        """Return the fully qualified URI, which tasks cannot derive from the Spark config."""
        filesystem, path = self.resolve()
        return filesystem.makeQualified(path).toString()

    def make_folder(self) -> str:
        """Create this folder and return its fully qualified URI."""
        filesystem, path = self.resolve()
        filesystem.mkdirs(path)
        return self.address()

    def exists(self) -> bool:
        """Return whether this path exists."""
        filesystem, path = self.resolve()
        return filesystem.exists(path)

    def names(self, pattern: str) -> list[str]:
        """List the names in this folder that match a glob pattern."""
        filesystem, path = (self / pattern).resolve()
        return [
            status.getPath().getName() for status in filesystem.globStatus(path) or []
        ]

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing file."""
        filesystem, path = self.resolve()
        stream = filesystem.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_bytes(self, limit: int = 2**31 - 1) -> bytes:
        """Read up to ``limit`` bytes from this file."""
        filesystem, path = self.resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes().decode()

    def write_json(self, document: dict) -> None:
        """Write a small JSON file, overwriting any existing file."""
        self.write_text(json.dumps(document, ensure_ascii=False, indent=1))

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        return json.loads(self.read_text())

    def size(self) -> int:
        """Return the total size in bytes of the files at this path, or 0 if there are none."""
        filesystem, path = self.resolve()
        return filesystem.getContentSummary(path).getLength() if self.exists() else 0

    @contextmanager
    def new_version(
        self, fingerprint: str = "", is_whole: bool = True
    ) -> Iterator["Location"]:
        """Yield the folder for this output's next version, and commit it if the block succeeds.

        ``fingerprint`` identifies the version's inputs. If ``is_whole`` is true, the version does
        not depend on earlier ones, so versions older than the retained snapshots expire.
        """
        version_number = max(self._version_numbers(), default=0) + 1
        version = self.new_child(f"v{version_number:06d}")
        yield version
        (version / COMMIT_MARKER).write_text(fingerprint)
        if is_whole and version_number > 1:
            delete_owned_folders(self.superseded())

    def new_child(self, name: str) -> "Location":
        """Return a child path to write to. If new, register it for ``delete_owned_folders``."""
        child = self / name
        if not child.exists():
            _CREATED_FOLDERS.add(child.uri)
        return child

    def current(self, fingerprint: str | None = None) -> "Location | None":
        """Return the latest committed version, if any, unless a given ``fingerprint`` differs."""
        version = next(self._complete_versions(), None)
        return (
            version
            if version and fingerprint in (None, (version / COMMIT_MARKER).read_text())
            else None
        )

    def snapshots(self) -> list["Location"]:
        """Return the retained committed versions, newest first. The current one is always kept."""
        return list(
            islice(self._complete_versions(), max(1, RETAINED_VERSIONS.of(self.spark)))
        )

    def superseded(self) -> list["Location"]:
        """Return the versions, committed or not, that are older than all snapshots."""
        oldest_uri = min((version.uri for version in self.snapshots()), default="")
        return [version for version in self._versions() if version.uri < oldest_uri]

    def _complete_versions(self) -> Iterator["Location"]:
        return (
            version
            for version in self._versions()
            if (version / COMMIT_MARKER).exists()
        )

    def _versions(self) -> list["Location"]:
        return [
            self / f"v{number:06d}"
            for number in sorted(self._version_numbers(), reverse=True)
        ]

    def _version_numbers(self) -> list[int]:
        return [int(name[1:]) for name in self.names(_VERSION_GLOB)]

    def write_table(
        self, df: DataFrame, fingerprint: str = "", per: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new Parquet version of this output and read it back.

        If ``per`` is given, the output is partitioned by that column.
        """
        with self.new_version(fingerprint) as version:
            df.write.parquet(version.uri, partitionBy=per)
        return self.spark.read.schema(df.schema).parquet(version.uri)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current version of this Parquet output."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no complete table at {self.uri}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(version.uri)

    def resume_table(
        self, fingerprint: str, build: Callable[[], DataFrame], per: str | None = None
    ) -> DataFrame:
        """Reuse this Parquet output if it matches a non-empty ``fingerprint``, or else build it."""
        if fingerprint and self.current(fingerprint):
            return self.read_table()
        return self.write_table(build(), fingerprint, per)


def arrow_uri(uri: str) -> str:
    """Convert a ``Location.address`` to a percent-encoded URI with the matching Arrow scheme."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


def resolve_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.address`` with Arrow, since Python tasks cannot access Hadoop.

    Arrow reads credentials from the executor's environment, not from the Hadoop configuration.
    """
    return FileSystem.from_uri(arrow_uri(uri))


def delete_owned_folders(folders: Iterable[Location]) -> None:
    """Delete each folder only if this run created it or its immediate parent."""
    for folder in folders:
        if not _CREATED_FOLDERS.isdisjoint({folder.uri, folder.uri.rpartition("/")[0]}):
            filesystem, path = folder.resolve()
            filesystem.delete(path, True)
            deleted = [
                uri
                for uri in _CREATED_FOLDERS.copy()
                if f"{uri}/".startswith(f"{folder.uri}/")
            ]
            _CREATED_FOLDERS.difference_update(deleted)
