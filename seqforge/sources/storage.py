"""Small files and folders of a store, through Spark's own file system.

Paths mean what they mean to ``spark.read``: any scheme that Spark has a file
system for, with the session's credentials, and the cluster's default file
system for paths without a scheme.  These functions run in the application,
not in tasks.

A record that changes over time is kept as numbered versions: each is written
under a temporary name and renamed into place, and the highest number counts.  A
writer that stops before the rename has changed nothing.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import SparkSession

from seqforge.context import hadoop_path, local_path

_VERSION = re.compile(r"^version-(\d{10})\.json$")


def _at(path: str):
    return hadoop_path(SparkSession.active(), path)


def exists(path: str) -> bool:
    fs, target = _at(path)
    return fs.exists(target)


def make_dirs(path: str) -> None:
    fs, target = _at(path)
    fs.mkdirs(target)


def _names(path: str, folders: bool) -> list[str]:
    fs, target = _at(path)
    if not fs.exists(target):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(target) if s.isDirectory() == folders)


def list_dirs(path: str) -> list[str]:
    """Names of the folders directly inside ``path``; none when it is missing."""
    return _names(path, folders=True)


def list_files(path: str) -> list[str]:
    """Names of the files directly inside ``path``; none when it is missing."""
    return _names(path, folders=False)


def move(source: str, target: str) -> None:
    """Rename a file or folder within its file system; fails when ``target`` exists."""
    fs, old = _at(source)
    _, new = _at(target)
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"cannot move {source} to {target}")


def remove(path: str) -> None:
    """Delete a file or folder that the caller made itself."""
    fs, target = _at(path)
    fs.delete(target, True)


def write_bytes(path: str, data: bytes) -> None:
    fs, target = _at(path)
    stream = fs.create(target, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def write_text(path: str, text: str) -> None:
    write_bytes(path, text.encode("utf-8"))


def read_text(path: str) -> str:
    fs, target = _at(path)
    if not fs.exists(target):
        raise FileNotFoundError(path)
    stream = fs.open(target)
    try:
        return SparkSession.active()._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def reserve(path: str) -> None:
    """Create an empty file that must not exist yet; of several callers one succeeds.

    This rests on the file system's exclusive create, which is atomic on local
    disks, HDFS and object stores with conditional writes.
    """
    fs, target = _at(path)
    if fs.getUri().getScheme() == "file":
        # Hadoop's local file system looks first and creates afterwards, which is not atomic.
        fs.mkdirs(target.getParent())
        with open(local_path(fs.makeQualified(target).toString()), "x"):
            return
    try:
        fs.create(target, False).close()
    except Exception as error:
        if fs.exists(target):
            raise FileExistsError(path) from error
        raise


def latest_record(folder: str) -> tuple[int, dict | None]:
    """Number and content of the newest version in ``folder``; 0 and None when there is none."""
    numbers = [int(m.group(1)) for name in list_files(folder) if (m := _VERSION.match(name))]
    if not numbers:
        return 0, None
    return max(numbers), json.loads(read_text(f"{folder}/version-{max(numbers):010d}.json"))


def publish_record(folder: str, number: int, record: dict) -> None:
    """Put version ``number`` in force; fails when another writer has published it already."""
    temporary = f"{folder}/.{uuid.uuid4().hex}"
    write_text(temporary, json.dumps(record, sort_keys=True))
    move(temporary, f"{folder}/version-{number:010d}.json")
