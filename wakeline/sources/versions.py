"""Versioned output folders whose contents are replaced atomically, without deleting data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "_notes.json"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if missing, on any file system Spark can access, and return its path."""
    fs, folder = _get_fs_and_path(spark, path)
    fs.mkdirs(folder)
    return path


def create_folder_exclusive(spark: SparkSession, path: str) -> None:
    """Create a folder, raising ``FileExistsError`` if it already exists."""
    fs, folder = _get_fs_and_path(spark, path)
    if fs.exists(folder):
        raise FileExistsError(path)
    fs.mkdirs(folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark would resolve it, for use outside Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_on_disk(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, folder = _get_fs_and_path(spark, path)
    return fs.getContentSummary(folder).getLength()


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Check whether a path is on the local file system rather than distributed storage."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def list_files_by_task(spark: SparkSession, parts_dir: str) -> list[list[str]]:
    """List part files grouped by task, in task order. Assumes the folder was written only once."""
    fs, folder = _get_fs_and_path(spark, parts_dir)
    files_by_task: dict[int, list[str]] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(folder)):
        if name.startswith("part-"):
            files_by_task.setdefault(int(name.split("-")[1]), []).append(
                f"{parts_dir}/{name}"
            )
    return [files_by_task[task] for task in sorted(files_by_task)]


def move_files(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files into a folder on the same file system, keeping their names."""
    for path in paths:
        fs, source = _get_fs_and_path(spark, path)
        if not fs.rename(
            source, _get_fs_and_path(spark, f"{folder}/{source.getName()}")[1]
        ):
            raise OSError(f"could not move {path} to {folder}")


def concat_part_files(
    spark: SparkSession, parts_dir: str, header: bytes, path: str
) -> None:
    """Concatenate ``header`` and a folder's part files, in task order, into a new file.

    The output is written under a temporary name that readers ignore, then renamed when complete.
    """
    src_fs, folder = _get_fs_and_path(spark, parts_dir)
    paths = {
        status.getPath().getName(): status.getPath()
        for status in src_fs.listStatus(folder)
    }
    part_names = sorted(name for name in paths if name.startswith("part-"))
    dst_fs, dst_path = _get_fs_and_path(spark, path)
    tmp_path = spark._jvm.org.apache.hadoop.fs.Path(
        dst_path.getParent(), f"_{dst_path.getName()}"
    )
    copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    with closing(dst_fs.create(tmp_path, False)) as out_stream:
        out_stream.write(bytearray(header))
        for name in sorted(part_names, key=lambda name: int(name.split("-")[1])):
            with closing(src_fs.open(paths[name])) as in_stream:
                copy_bytes(
                    in_stream, out_stream, spark._jsc.hadoopConfiguration(), False
                )
    if not dst_fs.rename(tmp_path, dst_path):
        raise OSError(f"could not complete {path}")


@dataclass(frozen=True, order=True)
class Version:
    """A version subfolder, named ``v<number>`` or ``v<number>-<tag>``."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder of numbered versions, where readers see the latest committed version.

    A version is committed only once its marker file exists, so a job that fails midway leaves the
    previous version readable. Commits use no renames, which makes them safe on object stores.
    Assumes a single writer, and leaves cleanup of old versions to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._spark = spark
        # Cached on first write: the sole writer knows all versions and can skip repeated listings.
        self._known: list[Version] | None = None

    def committed(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return [version for version in self._started() if self._is_committed(version)]

    def current(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, optionally filtered by ``tag``, or ``None``."""
        newest_first = (v for v in reversed(self._started()) if tag in (None, v.tag))
        return next(filter(self._is_committed, newest_first), None)

    def require_current(self, tag: str | None = None) -> Version:
        """Like :meth:`current`, but raise ``FileNotFoundError`` if there is no such version."""
        version = self.current(tag)
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self.root}")
        return version

    def notes(self, version: Version) -> dict[str, Any]:
        """Read the metadata stored with a version."""
        fs, path = _get_fs_and_path(self._spark, f"{version.path}/{METADATA_FILE}")
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    @contextmanager
    def new_version(self, tag: str = "", **metadata: Any) -> Iterator[str]:
        """Yield the path of a new version, and commit it if the block exits without an error.

        Any ``metadata`` is stored with the version as JSON.
        """
        self._known = self._started()
        number = self._known[-1].number + 1 if self._known else 1
        path = f"{self.root}/v{number:06d}" + (f"-{tag}" if tag else "")
        self._known.append(Version(number, tag, path))
        yield path
        if metadata:
            self._create(
                f"{path}/{METADATA_FILE}", json.dumps(metadata, indent=1).encode()
            )
        self._create(f"{path}/{COMMIT_MARKER}", b"")

    def _create(self, path: str, content: bytes) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def _started(self) -> list[Version]:
        if self._known is not None:
            return self._known
        fs, root = _get_fs_and_path(self._spark, self.root)
        versions = []
        for status in fs.listStatus(root) if fs.exists(root) else ():
            name = status.getPath().getName()
            number, _, tag = name[1:].partition("-")
            if name.startswith("v") and number.isdigit():
                versions.append(Version(int(number), tag, f"{self.root}/{name}"))
        return sorted(versions)

    def _is_committed(self, version: Version) -> bool:
        fs, marker = _get_fs_and_path(self._spark, f"{version.path}/{COMMIT_MARKER}")
        return fs.exists(marker)
