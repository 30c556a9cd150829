"""Stream binary files to and from a shared directory inside Spark tasks.

Spark's binary file source loads a whole file into memory and there is no binary sink, so tasks open
these files through Arrow. The directory's file system must be accessible to Arrow on the executors.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa

from wakeline.storage import resolve_in_task

BUFFER_BYTES = 2**20


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to ``name`` on success.

    A failed attempt leaves at most a hidden file, and a retry overwrites the earlier output.
    """
    filesystem, path = resolve_in_task(folder)
    temp_path = posixpath.join(path, f"_pending-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    filesystem.move(temp_path, posixpath.join(path, name))


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for reading as a buffered, seekable binary stream."""
    filesystem, path = resolve_in_task(uri)
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)
