"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

BATCH_BYTES_PER_CORE = 256 << 20


def batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int]:
    """Return file stream options that limit micro-batch size, so a backlog is checkpointed incrementally."""
    if max_files:
        return {"maxFilesPerTrigger": max_files}
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


class SharedPath:
    """A file or folder on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        entries = (
            (status.getPath().getName() for status in self._fs.listStatus(self._path))
            if self.exists()
            else ()
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        temp_file = (
            SharedPath(self._spark, self._path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self._text)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
