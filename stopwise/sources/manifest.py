"""An atomically updated manifest that tracks a table's committed files."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from stopwise.sources.files import resolve_hadoop_path

# Exceptions that checksummed file systems raise when reading a partially written file.
_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


class Manifest:
    """A versioned JSON manifest stored under ``path``. Concurrent writers are not supported.

    Versions alternate between two files, and a partial write is ignored as invalid JSON. A crash therefore
    leaves either the old content or the new, even on a file system without rename support.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = [f"{path}/even.json", f"{path}/odd.json"]

    def read(self) -> dict:
        """Return the content of the latest complete version, or an empty dict if there is none."""
        return self._latest()["content"]

    def write(self, content: dict) -> None:
        """Write ``content`` as the next version."""
        version = self._latest()["version"] + 1
        payload = json.dumps({"version": version, "content": content})
        filesystem, path = resolve_hadoop_path(self._spark, self._files[version % 2])
        stream = filesystem.create(path, True)
        try:
            stream.write(payload.encode())
        finally:
            stream.close()

    def _latest(self) -> dict:
        records = filter(None, map(self._complete, self._files))
        return max(
            records,
            key=lambda record: record["version"],
            default={"version": 0, "content": {}},
        )

    def _complete(self, file: str) -> dict | None:
        filesystem, path = resolve_hadoop_path(self._spark, file)
        if not filesystem.exists(path):
            return None
        stream = filesystem.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return None
            raise
        finally:
            stream.close()
