"""File system operations that Spark's readers and writers do not provide. None of them deletes data."""

from pyspark.sql import SparkSession

# By default, the file stream source skips new files that are over a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path qualified with its scheme and host, so it resolves identically on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def create(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def count(self, pattern: str) -> int:
        return len(self._files.globStatus(self._path(pattern)) or ())

    def publish(self, staging_path: str, path: str) -> None:
        """Commit a completed staging directory with a single rename. The target path must not exist."""
        target = self._path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(staging_path), target
        ):
            raise OSError(
                f"cannot publish {staging_path} as {path}; is another job writing this table?"
            )
