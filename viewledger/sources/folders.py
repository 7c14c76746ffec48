"""Directory metadata and file operations for any storage that Spark can read."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A location on one of the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(path)

    @property
    def location(self) -> str:
        """The fully qualified location, including scheme and host."""
        return self._path.toString()

    @property
    def url(self) -> str:
        """The location as a percent-encoded URL."""
        return self._path.toUri().toASCIIString()

    @property
    def arrow_url(self) -> str:
        """The location as a URL compatible with ``pyarrow.fs``."""
        return re.sub("^s3a:", "s3:", self.url)

    @property
    def url_path(self) -> str:
        """The path without scheme and host, percent-encoded as in Spark's ``_metadata.file_path``."""
        return self._path.toUri().getRawPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._file_system.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def put(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its URL."""
        path = self._path.suffix(f"/{name}")
        stream = self._file_system.create(path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path.toUri().toASCIIString()

    def pattern(self, relative_glob: str) -> str:
        """Return ``relative_glob`` as an absolute pattern, escaping glob characters in the directory's own path."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location) + f"/{relative_glob}"

    def has(self, relative_glob: str) -> bool:
        """Return whether any path matches a glob pattern. Only directory levels with a wildcard are listed."""
        return bool(
            self._file_system.globStatus(self._hadoop.Path(self.pattern(relative_glob)))
        )

    def find(self, relative_glob: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        entries = (
            self._file_system.globStatus(self._hadoop.Path(self.pattern(relative_glob)))
            or []
        )
        return [
            entry.getPath().toString().removeprefix(f"{self.location}/")
            for entry in entries
        ]

    def copy(self, name: str, target: "Folder", target_name: str) -> None:
        """Copy a file from this directory to the ``target`` directory."""
        source = self._path.suffix(f"/{name}")
        destination = target._path.suffix(f"/{target_name}")
        hadoop_conf = self._file_system.getConf()
        self._hadoop.FileUtil.copy(
            self._file_system,
            source,
            target._file_system,
            destination,
            False,
            hadoop_conf,
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        entries = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)
