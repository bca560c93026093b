"""Path operations on any file system the session can access, via Hadoop's FileSystem API."""

from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from lakeproducts.dates import as_utc


class Location:
    """A file or folder. `str()` returns the path to pass to Spark."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}", self)

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self._text.rpartition("/")[2]

    @property
    def partition_value(self) -> str:
        """The unescaped value from a `<column>=<value>` partition folder name."""
        value = unquote(self.name.partition("=")[2])
        return "" if value == "__HIVE_DEFAULT_PARTITION__" else value

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._fs.isDirectory(self._path)

    def modified_at(self) -> datetime:
        """Return the last modification time in UTC."""
        millis = self._fs.getFileStatus(self._path).getModificationTime()
        return as_utc(datetime.fromtimestamp(millis / 1000, UTC))

    def folders(self, pattern: str = "*") -> list["Location"]:
        """List non-hidden subfolders matching a glob in name order; empty for a missing path."""
        entries = self._fs.globStatus((self / pattern)._path) or []
        names = sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def size(self) -> tuple[int, int]:
        """Return the number of data files at or below this path and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return (
            summary.getFileCount() - (self / "_SUCCESS").exists(),
            summary.getLength(),
        )

    def make_folder(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def put_text(self, name: str, text: str) -> "Location":
        """Atomically create a small UTF-8 file in this folder."""
        target = self / name
        with FreshLocation(self, prefix="_draft-") as temp_file:
            stream = self._fs.create(temp_file._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            temp_file.move_to(target)
        return target

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        if self._parent:
            return self._parent._fs
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class FreshLocation(Location):
    """A unique path under `parent`, owned by this run. Only these paths may be deleted.

    When used as a context manager, the path is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str = ""):
        super().__init__(parent.spark, f"{parent}/{prefix}{uuid4().hex}", parent)

    def __enter__(self) -> "FreshLocation":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()

    def new_part(self) -> "FreshLocation":
        """Return a unique child path, named as a partition so Spark reads it with this folder."""
        return FreshLocation(self, prefix="part=p")

    def discard(self, child: str | None = None) -> None:
        """Recursively delete this path, or only its subfolder `child` if given."""
        self._fs.delete((self / child if child else self)._path, True)

    def discard_at_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
