"""A memory-mapped broadcast that is stored once per executor instead of once per Python worker."""

import mmap

from pyspark.sql import SparkSession

# Together with pickle's 7-byte header, the marker aligns the payload to 8 bytes, which speeds up NumPy reads.
_PAYLOAD_MARKER = b"<broadcast bytes>"


class SharedBytes:
    """Broadcast bytes that tasks can read without copying.

    Spark passes a broadcast to workers as a file, and each normally unpickles its own copy. Pickle stores bytes
    verbatim, so workers can memory-map the file instead. With I/O encryption there is no such file, and workers
    fall back to the regular broadcast value.
    """

    def __init__(self, spark: SparkSession, data: bytes):
        self._broadcast = spark.sparkContext.broadcast(_PAYLOAD_MARKER + data)
        self._size = len(data)

    def view(self) -> memoryview:
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        else:
            buffer = self._broadcast.value
        return memoryview(buffer)[
            buffer.find(_PAYLOAD_MARKER) + len(_PAYLOAD_MARKER) :
        ][: self._size]

    def destroy(self) -> None:
        self._broadcast.destroy()
