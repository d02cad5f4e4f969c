"""Small shared files that several writers agree by: created whole, once, or not at all."""

from __future__ import annotations

import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _link_new(path: str, text: str) -> bool:
    """On a mounted folder a hard link is refused when its name is taken."""
    folder = os.path.dirname(path)
    os.makedirs(folder, exist_ok=True)
    with tempfile.NamedTemporaryFile("w", dir=folder, prefix=".new-", encoding="utf-8") as file:
        file.write(text)
        file.flush()
        try:
            os.link(file.name, path)
        except FileExistsError:
            return False
    return True


def _rename_new(spark: SparkSession, path: str, text: str) -> bool:
    """Other file systems refuse to rename onto a file that exists."""
    jvm = spark.sparkContext._jvm
    target, fs = _hadoop(spark, path)
    fs.mkdirs(target.getParent())
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".new-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), no_options)
    except Py4JJavaError as refused:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(refused.java_exception.getClass().getName()):
            return False
        raise
    return True


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text`` unless one of that name exists; tells whether it was created.

    Of several writers at once one succeeds, and nobody sees a file without its whole text.
    """
    if "://" in path and not path.startswith("file:"):
        return _rename_new(spark, path, text)
    return _link_new(path.removeprefix("file://").removeprefix("file:"), text)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder, sorted; none if there is no such folder."""
    path, fs = _hadoop(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(name for s in fs.listStatus(path) if not (name := s.getPath().getName()).startswith("."))


def read(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    found, fs = _hadoop(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
