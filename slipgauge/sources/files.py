"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from slipgauge.session import new_shared_path


class Files:
    """Wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)
        self._claimed: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def describe(self, path: str) -> str:
        """Return a file's path, size and modification time as a string."""
        status = self._system.getFileStatus(self._path(path))
        return f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}"

    def parquet_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` present in its first Parquet file, without a Spark job."""
        files = df._jdf.inputFiles()
        if not len(files):
            return df.columns
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(
            self._settings, self._path(self._jvm.java.net.URI(files[0]))
        )
        schema = footer.getFileMetaData().getSchema()
        file_cols = [
            schema.getFieldName(index) for index in range(schema.getFieldCount())
        ]
        partition_cols = re.findall("/([^/=]+)=", files[0])
        return [
            name
            for name in df.columns
            if name in map(str.lower, file_cols + partition_cols)
        ]

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}.")

    def claim(self, directory: str) -> str:
        """Record ownership of a directory the caller is about to create. It must not exist yet."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._claimed.add(directory)
        return directory

    def release(self, directory: str) -> None:
        """Delete a directory only if it was claimed through this instance."""
        if directory in self._claimed:
            self._claimed.remove(directory)
            self._system.delete(self._path(directory), True)


@contextmanager
def working_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise ``rows`` as a Parquet table in the shared directory, and delete it on exit."""
    temp_dir = new_shared_path(spark, "work")
    fs = Files(spark, temp_dir)
    try:
        rows.write.parquet(fs.claim(temp_dir))
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        fs.release(temp_dir)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a digest that changes when a file under ``paths`` is added, removed or rewritten."""
    fs = Files(spark, paths[0])
    if all(map(fs.is_file, paths)):
        return hashlib.sha256(repr([*map(fs.describe, paths)]).encode()).hexdigest()[
            :16
        ]
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    file_count, checksum = listing.agg(count("*"), F.hex(digest)).first()
    return f"{file_count} files {checksum}"
