"""Directory checks and marker file I/O for any file system that Spark supports."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

# Spark ignores files and directories whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def join(root: str, *parts: str) -> str:
    """Join the parts of a path or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


class Location:
    """A file or directory on local disk, HDFS or an object store, accessed through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, root: str, *parts: str):
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(join(root, *parts))
        self._spark = spark
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    @property
    def parent_uri(self) -> str:
        return self._path.getParent().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> Iterator[str]:
        """Lazily yield the names of this directory's direct children, or nothing if it does not exist."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def data_entries(self) -> Iterator[str]:
        """Iterate over the names in this directory, skipping the hidden entries that Spark ignores."""
        return (
            name for name in self.children() if not name.startswith(_HIDDEN_PREFIXES)
        )

    def first_data_entry(self) -> str | None:
        return next(self.data_entries(), None)

    def move_to_new(self, target: str) -> bool:
        """Move this directory to `target` on the same file system. Return False if it is missing or `target` exists."""
        destination = Location(self._spark, target)
        if not self.exists() or destination.exists():
            return False
        self._fs.mkdirs(destination._path.getParent())
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not move {self.uri} to {destination.uri}")
        return True

    def require_unused(self) -> None:
        """Raise if this location contains data, so a mistyped output path cannot cause data loss."""
        if self.first_data_entry():
            raise FileExistsError(f"{self.uri} already holds data")

    def require_only(self, prefix: str, description: str) -> None:
        """Raise if any data entry does not start with `prefix`, which indicates a different dataset."""
        for name in self.data_entries():
            if not name.startswith(prefix):
                raise FileExistsError(
                    f"{self.uri} holds {name}, which is no {description}"
                )

    def require_only_partitions(self, column: str) -> None:
        self.require_only(f"{column}=", f"partition by {column}")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
