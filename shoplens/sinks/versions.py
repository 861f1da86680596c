"""Tables that are replaced as a whole or in parts, and are whole at any time.

New rows always go to new folders beside the old ones. A small file that lists the folders making up the
table is written last, so a write that fails midway leaves the table as it was, and readers that are still
at work keep their files. Old folders stay until the table's owner deletes them, or until ``drop_old`` does,
which only deletes folders written by the same process.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_LIST = "_folders-"  # Spark's readers skip names that begin so

#: The folders that this process has written.
_WRITTEN: set[str] = set()


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and a function that makes paths below it."""
    jvm = spark.sparkContext._jvm
    make = jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), lambda name: make(f"{path.rstrip('/')}/{name}")


def _lists(spark: SparkSession, path: str) -> list[str]:
    """The names of the lists of folders ever in force, the current one last."""
    files, at = _files(spark, path)
    return sorted(status.getPath().getName() for status in files.globStatus(at(f"{_LIST}*")) or [])


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders below ``path`` that make up its table now; none if it was never written."""
    lists = _lists(spark, path)
    if not lists:
        return []
    files, at = _files(spark, path)
    stream = files.open(at(lists[-1]))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def switch(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Make ``folders``, all written before, the table from now on."""
    files, at = _files(spark, path)
    lists = _lists(spark, path)
    number = int(lists[-1].split("-")[1]) + 1 if lists else 1
    name = f"{number:012d}-{uuid.uuid4().hex[:8]}"
    draft = at(f"_draft-{name}")
    stream = files.create(draft)
    try:
        stream.write(bytearray(json.dumps(folders).encode()))
    finally:
        stream.close()
    if not files.rename(draft, at(f"{_LIST}{name}")):
        raise OSError(f"could not switch {path} to its new version")


def write_folder(path: str, write: Callable[[str], None]) -> str:
    """Have ``write`` fill a new folder below ``path`` and return the folder's name. The table doesn't change."""
    name = f"rows-{uuid.uuid4().hex[:12]}"
    write(f"{path.rstrip('/')}/{name}")
    _WRITTEN.add(f"{path.rstrip('/')}/{name}")
    return name


def drop_old(spark: SparkSession, path: str) -> list[str]:
    """Delete the folders below ``path`` that this process wrote and that are no longer part of the table. Returns
    the names of old folders by others, which are left for the table's owner to delete."""
    files, at = _files(spark, path)
    current = {folder.split("/")[0] for folder in current_folders(spark, path)}
    left = []
    for status in files.globStatus(at("rows-*")) or []:
        name = status.getPath().getName()
        folder = f"{path.rstrip('/')}/{name}"
        if name in current:
            continue
        if folder in _WRITTEN and files.delete(at(name), True):
            _WRITTEN.discard(folder)
        else:
            left.append(name)
    return left


def read_current(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """The rows of the table at ``path`` as of now; none if it was never written."""
    folders = current_folders(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load([f"{path.rstrip('/')}/{folder}" for folder in folders])


def replace(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the rows of the table at ``path`` by ``df``, which may read the same table; returns the new rows."""
    folder = write_folder(path, lambda target: df.write.format(fmt).save(target))
    switch(df.sparkSession, path, [folder])
    return read_current(df.sparkSession, path, df.schema, fmt)
