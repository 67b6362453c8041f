"""Small-file and directory operations on any storage Spark can access, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing `path`. For markers and other small files, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java_class("Path")
        self._store = self._path(path).getFileSystem(self._conf)
        self._reserved: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, which is independent of a process's working directory."""
        return self._store.makeQualified(self._path(path)).toString()

    def children(self, directory: str) -> dict[str, float]:
        """Map each name in `directory` to its modification time, in seconds on the file system's clock."""
        if not self.exists(directory):
            return {}
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._store.listStatus(self._path(directory))
        }

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob `pattern`."""
        return [
            status.getPath().toString()
            for status in self._store.globStatus(self._path(pattern)) or ()
        ]

    def read(self, path: str) -> bytes:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write to a temporary file and rename it to `path`, so readers never see a partial write."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        stream = self._store.create(self._path(temp_path))
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path):
            self._rename_over(temp_path, path)
        else:
            self.rename(temp_path, path)

    def touch(self, path: str) -> None:
        """Create an empty file, or update its modification time."""
        self._store.create(self._path(path)).close()

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._store.mkdirs(self._path(path))

    def rename(self, source: str, destination: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        self.make_folder(destination.rpartition("/")[0])
        if not self._store.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not rename {source} to {destination}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique path starting with `prefix`. Only reserved paths can be removed."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._reserved.add(path)
        return path

    def owns(self, path: str) -> bool:
        """Return whether `path` or one of its ancestors was reserved by this instance."""
        while path and path not in self._reserved:
            path, _, name = path.rpartition("/")
            if name == "..":
                return False
        return bool(path)

    def remove(self, path: str) -> None:
        """Recursively delete `path`, which must be at or under a path reserved by this instance."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not created by this job")
        self._store.delete(self._path(path), True)

    def _rename_over(self, source: str, destination: str) -> None:
        rename_enum = self._java_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java_class("FileContext").getFileContext(
            self._store.getUri(), self._conf
        )
        context.rename(self._path(source), self._path(destination), options)

    def _java_class(self, name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")
