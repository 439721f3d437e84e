"""Small-file I/O and directory operations on any Hadoop-compatible file system (local, HDFS, s3a, ...)."""

import re

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def join_path(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Bypass Hadoop's .crc files on the local file system; manual edits would otherwise fail checksum verification.
    if is_instance_of(
        spark.sparkContext._gateway, file_system, "org.apache.hadoop.fs.LocalFileSystem"
    ):
        file_system = file_system.getRaw()
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted names matching a glob pattern in ``directory``, or an empty list if it does not exist."""
    return list(Folder(spark, directory).sizes(pattern))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme that Spark resolves it to."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


class Folder:
    """A directory whose entries are listed, moved and deleted by relative path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._location(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._file_system.exists(self._entry(name))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching a glob pattern, which may include subdirectories."""
        return {
            _get_relative_name(status, pattern): status.getLen()
            for status in self._matches(pattern) or ()
        }

    def any_name(self, pattern: str) -> str | None:
        """Return one name matching a glob pattern, if any, without fetching the others."""
        statuses = self._matches(pattern)
        return _get_relative_name(statuses[0], pattern) if statuses else None

    def move(self, name: str, destination: str) -> None:
        """Move an entry to ``destination``, which must not already exist."""
        target = self._location(destination)
        if not self._file_system.exists(target.getParent()):
            self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._entry(name), target
        ):
            raise OSError(f"cannot move {join_path(self._path, name)} to {destination}")

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Intended only for entries created by the current run."""
        self._file_system.delete(self._entry(name), True)

    def make_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted on process exit."""
        if self.has(name) or not self._file_system.mkdirs(self._entry(name)):
            raise OSError(f"cannot make a new folder {join_path(self._path, name)}")
        self._file_system.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._location(join_path(self._path, name))

    def _matches(self, pattern: str):
        return self._file_system.globStatus(
            self._location(join_path(escape_glob(self._path), pattern))
        )


def _get_relative_name(status, pattern: str) -> str:
    return "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
