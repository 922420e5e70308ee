"""Folders on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_VERSION_NAME = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Folder:
    """A path, accessed through Hadoop so that it resolves exactly as it does for Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def qualified_path(self) -> str:
        """The absolute path, with its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def uri(self) -> str:
        """The qualified path, percent-encoded."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._hadoop_path)
        )
        # Fetch the listing as one '{path,path}' string to avoid three Py4J calls per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified_path}/")[1:])

    def read_json(self) -> Any:
        """Read the small JSON file at this path, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, value: Any) -> None:
        """Atomically write a small JSON file to this path, which must not already exist."""
        temp_file = Folder(
            self.spark, f"{self.path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        )
        with closing(self._file_system.create(temp_file._hadoop_path)) as stream:
            stream.write(json.dumps(value).encode())
        temp_file.rename(self)

    def create_until_exit(self) -> Folder:
        """Create this folder, which must not already exist, and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)
        return self

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def rename(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"could not publish {target.path}; is another job writing there?"
            )

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subfolder and delete it when the context exits."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_folder
        finally:
            temp_folder._file_system.delete(temp_folder._hadoop_path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class VersionedFolder:
    """Numbered versions of a table or model. The highest version is the current one.

    Output is written to a hidden staging folder and published with a single rename. Readers therefore
    see either the old or the new state, never a mix, and a job that fails mid-write changes nothing.
    """

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.folder = folder

    @property
    def version(self) -> int:
        """The current version number; 0 until the first overwrite."""
        names = self._version_names()
        return int(names[-1][1:]) if names else 0

    @property
    def current(self) -> Folder:
        return self._version_folder(self.version)

    def superseded(self) -> list[str]:
        """Return the paths of older versions, which can be expired once all their readers have finished."""
        return [(self.folder / name).path for name in self._version_names()[:-1]]

    def _publish_version(self, write_fn: Callable[[Folder], None]) -> None:
        self._publish(write_fn, self._version_folder(self.version + 1))

    def _publish(self, write_fn: Callable[[Folder], None], target: Folder) -> None:
        with self.folder.temporary("_pending") as staging_folder:
            write_fn(staging_folder)
            staging_folder.rename(target)
        log.info("published %s", target.path)

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"v{version:08d}"

    def _version_names(self) -> list[str]:
        return [name for name in self.folder.names() if _VERSION_NAME.fullmatch(name)]
