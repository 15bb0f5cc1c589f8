"""Driver-side file system operations using Spark's Hadoop client."""

import re
from contextlib import closing

from pyspark.sql import SparkSession

# For files that may be edited by hand. On a local disk, Hadoop would otherwise keep a hidden checksum file for each.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Storage:
    """Path operations on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualify(self, path: str) -> str:
        """Return the absolute path with its scheme, so that it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        # Fetch all names from the JVM as one string; three Py4J calls per name would quickly dominate load time.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(hadoop_path)
        )
        serialized_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(
            f",{serialized_paths[1:-1]}".split(f",{self.qualify(folder).rstrip('/')}/")[
                1:
            ]
        )

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories if missing, without writing a checksum file."""
        fs, hadoop_path = self._locate(path)
        (
            fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
        ).createNewFile(hadoop_path)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. The path must not already exist."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        fs, hadoop_path = self._locate(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)
