"""File system operations on any storage Spark can access: HDFS, object stores or local disk."""

from pyspark.sql import SparkSession

from tallyframe.errors import MissingInputError


class HadoopPath:
    """A file or directory path, accessed through the Hadoop FileSystem for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists or matches anything as a glob."""
        return self._storage.exists(self._path) or bool(
            self._storage.globStatus(self._path)
        )

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._storage.isFile(self._path)

    def folder_depth(self) -> int:
        """Return this directory's depth, or the enclosing directory's for a file or glob."""
        directory = self._storage.makeQualified(self._path)
        while not self._storage.isDirectory(directory):
            directory = directory.getParent()
        return directory.depth()

    def child_names(self) -> list[str]:
        """List the names of the directory's direct children; empty if it does not exist."""
        if not self._storage.exists(self._path):
            return []
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def create_file(self, content: str | bytes = "") -> None:
        """Write a small file, encoding text as UTF-8. Fails if the file already exists."""
        stream = self._storage.create(self._path, False)
        try:
            stream.write(
                content.encode("utf-8") if isinstance(content, str) else content
            )
        finally:
            stream.close()

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fails if it already exists."""
        if self._storage.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)

    def rename(self, name: str) -> None:
        """Rename a directory created by this run to its final name. Fails if the target exists."""
        target = self._path.getParent().suffix(f"/{name}")
        if self._storage.exists(target) or not self._storage.rename(self._path, target):
            raise OSError(f"Cannot rename {self._path.toString()} to {name}")

    def remove(self) -> None:
        """Recursively delete a directory created by this run."""
        self._storage.delete(self._path, True)


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``MissingInputError`` if it does not exist."""
    if not HadoopPath(spark, path).exists():
        raise MissingInputError(path)
    return path
