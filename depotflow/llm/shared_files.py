"""Read and write binary files in a directory shared by all executors."""

import fcntl
import hashlib
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkFiles


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success.

    A failed task leaves no partial file at the final path, and concurrent attempts of the same
    task do not corrupt each other's output.
    """
    fs, path = _locate(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
    fs.create_dir(parent_dir)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _locate(uri)
    return fs.open_input_file(path)


def memory_map(uris: Sequence[str]) -> tuple[pa.Buffer, list[int]]:
    """Memory-map immutable files as one buffer whose pages are shared by all workers on a host.

    Returns the buffer and the file sizes. A single file on a mounted file system is mapped in
    place. Otherwise each executor first concatenates the files into a cache file in the
    ``SparkFiles`` root directory. A file lock ensures that only one of its workers makes the copy.
    """
    locations = list(map(_locate, uris))
    sizes = [fs.get_file_info(path).size for fs, path in locations]
    fs, path = locations[0]
    if len(uris) > 1 or not isinstance(fs, LocalFileSystem):
        cache_key = hashlib.sha256("\n".join(uris).encode()).hexdigest()
        cache_path = Path(SparkFiles.getRootDirectory(), cache_key).absolute()
        with cache_path.with_suffix(".lock").open("w") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            if not cache_path.exists():
                _concat_files(uris, cache_path.as_uri())
        path = str(cache_path)
    with pa.memory_map(path) as mapped:
        return mapped.read_buffer(), sizes


def _concat_files(uris: Sequence[str], target_uri: str) -> None:
    with create(target_uri) as target:
        for uri in uris:
            with open_file(uri) as source:
                shutil.copyfileobj(source, target)


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)
