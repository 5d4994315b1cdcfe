"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

BYTES_PER_BATCH = 256 << 30


def get_batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return the file source option that caps micro-batch size when processing a backlog."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


class HadoopFileSystem:
    """File system client that uses the Spark session's Hadoop configuration and credentials."""

    # Folders allocated by this process. Only these may be deleted.
    _own_folders: set[str] = set()

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def new_folder(self, prefix: str) -> str:
        """Allocate a unique folder path and register it so that `discard` can delete it."""
        folder = f"{prefix}{uuid.uuid4().hex[:12]}"
        self._own_folders.add(folder)
        return folder

    def disown(self, path: str) -> None:
        """Protect ``path`` and any folder containing it from `discard`, because it is now referenced elsewhere."""
        self._own_folders.difference_update(
            filter(path.startswith, list(self._own_folders))
        )

    def discard(self, folder: str) -> bool:
        """Delete a folder only if `new_folder` allocated it in this process. Return whether it was deleted."""
        if folder not in self._own_folders:
            return False
        self._own_folders.remove(folder)
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)
        return True

    def size_bytes(self, path: str) -> int:
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"there is no file {path}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a new file by writing and renaming a hidden temp file, so readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._path(f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, document: Any) -> None:
        self.write_text(path, json.dumps(document, ensure_ascii=False) + "\n")

    def fingerprint(self, paths: Sequence[str]) -> str:
        """Hash the path, size and modification time of every file under ``paths`` without reading its contents."""
        files_df = (
            self._spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(paths))
        )
        return str(
            files_df.coalesce(1)
            .agg(bit_xor(xxhash64("path", "length", "modificationTime")))
            .first()[0]
        )
