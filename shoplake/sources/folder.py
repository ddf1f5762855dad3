"""Directory operations on any file system that Spark can access."""

from pyspark.sql import SparkSession


class Folder:
    """Directory listing and marker file I/O, using the Hadoop FileSystem API to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made_here = False

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(self.sizes())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each entry, keyed by name."""
        entries = (
            self._files.listStatus(self._location)
            if self._files.exists(self._location)
            else ()
        )
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._location.suffix(f"/{name}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._location.suffix(f"/{name}")):
            raise OSError(f"could not create {self.path}/{name}")

    def move(self, name: str, target: "Folder") -> None:
        """Move a file to another directory on the same file system, keeping its name."""
        self._files.mkdirs(target._location)
        if not self._files.rename(
            self._location.suffix(f"/{name}"), target._location.suffix(f"/{name}")
        ):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def create(self) -> "Folder":
        """Create the directory, which must not already exist. Only the instance that created it can delete it."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._made_here = self._files.mkdirs(self._location)
        return self

    def discard(self, at_exit: bool = False) -> None:
        """Delete the directory created by this instance, immediately or on application exit."""
        if not self._made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        if at_exit:
            self._files.deleteOnExit(self._location)
        else:
            self._files.cancelDeleteOnExit(self._location)
            self._files.delete(self._location, True)
