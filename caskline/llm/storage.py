"""Binary files in shared storage, written and read by tasks.

Paths are URIs of any file system that Arrow can open; a plain path is a local
or mounted one.  A task names its file uniquely and reports it as a row, so
files of failed or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path inside it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """A new file with a name of its own in ``folder``: its URI and its output stream."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = locate(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return name, system.open_output_stream(path)


def spread(files: DataFrame, order: str) -> DataFrame:
    """A table of files dealt out evenly, so that each task reads about one file."""
    return files.repartitionByRange(max(1, files.count()), order)
