"""Binary file I/O for Spark tasks on shared storage.

Each task attempt writes to a unique file name and returns that name through Spark. A manifest,
written last, lists the committed files, so output from failed or duplicate attempts is never read.
"""

import json
import os
import uuid
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from aneroid.sources.files import Folder

_MANIFEST = "manifest.json"

# Maps the supported Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "viewfs": "viewfs",
}


def to_local_path(path: str) -> str | None:
    """Convert ``path`` to an absolute local path, or return None if it is remote."""
    if path.startswith("file:"):
        return "/" + path.removeprefix("file:").lstrip("/")
    return None if urlsplit(path).scheme else os.path.abspath(path)


def to_arrow_uri(path: str) -> str:
    """Convert a remote ``path`` to an Arrow filesystem URI."""
    scheme, _, location = path.partition(":")
    if scheme.lower() not in _SCHEMES:
        raise ValueError(
            f"tasks cannot reach {path}; use a mounted folder or one of {[*_SCHEMES]}"
        )
    return f"{_SCHEMES[scheme.lower()]}:{location}"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_path := to_local_path(path):
        return fs.LocalFileSystem(use_mmap=True), local_path
    return fs.FileSystem.from_uri(to_arrow_uri(path))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its absolute path.

    Fails fast if the folder already contains committed output or is on an unsupported filesystem.
    """
    _resolve_filesystem(str(path))
    folder = Folder(
        spark, path if urlsplit(str(path)).scheme else os.path.abspath(path)
    )
    if folder.names(_MANIFEST):
        raise FileExistsError(f"{folder.path} already holds finished output")
    folder.create()
    return folder.path


def unique_file_name(stem: str, extension: str = "") -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex[:16]}{extension}"


def open_output(path: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Local files are memory-mapped."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays of any length to an uncompressed, single-row Arrow file."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    with open_output(path) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def read_arrays(path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by :func:`write_arrays` as zero-copy views."""
    with open_input(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def publish_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    """Commit the output in ``folder`` by writing its manifest."""
    Folder(spark, folder).publish_text(_MANIFEST, json.dumps(manifest))


def read_manifest(folder: str) -> dict:
    """Read the manifest written by :func:`publish_manifest`."""
    with open_input(f"{folder}/{_MANIFEST}") as source:
        return json.loads(source.read())
