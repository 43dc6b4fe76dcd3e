"""File and directory operations on the file system Spark is configured to use."""

from pyspark.sql import SparkSession

_MAX_ARRAY_LENGTH = 2**31 - 1


class HadoopFileSystem:
    """Lists and renames paths through the Hadoop FileSystem API. It never deletes anything."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(jvm, "org.apache.hadoop.fs.FileUtil")
        self._arrays = getattr(jvm, "org.apache.commons.lang3.ArrayUtils")
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        paths = self._file_util.stat2Paths(
            self._system.listStatus(self._path(directory))
        )
        if not len(paths):
            return []
        # Serialize the listing as "{path,path}" to fetch it in one JVM call, regardless of length.
        listing = self._arrays.toString(paths)[1:-1]
        names = f",{listing}".split(f",{paths[0].getParent().toString()}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def set_time(self, path: str, mtime_ms: int) -> None:
        """Set a file's modification time, in epoch milliseconds."""
        self._system.setTimes(self._path(path), mtime_ms, -1)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to a target path that must not already exist."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not rename {source} to {target}")

    def claim(self, source: str, target: str) -> bool:
        """Move a non-empty directory to ``target``. Return False if another writer claimed it first.

        In a race, the losing writer's directory can end up nested inside the winner's. The source
        name should therefore start with '_', which hides it from readers until it is moved back.
        """
        try:
            self.rename(source, target)
        except FileExistsError:
            return False
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self.exists(nested_path):
            self.rename(nested_path, source)
            return False
        return True

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.head(path, _MAX_ARRAY_LENGTH).decode()

    def head(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of a file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()
