"""Arrays in shared storage that Python workers write whole and read memory-mapped."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark import cloudpickle


def local_path(uri: str) -> str | None:
    """The path of a file that every machine sees under the same name; None for another store's."""
    parsed = urlparse(uri)
    return unquote(parsed.path) if parsed.scheme in ("", "file") else None


def save_array(uri: str, array: np.ndarray) -> None:
    """Write ``array`` under its final name in one step, so a task that runs twice leaves one whole file."""
    path = local_path(uri)
    if path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = f"{path}.{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            np.save(file, array)
        os.replace(part, path)
        return
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as file:
        np.save(file, array)
    store.move(part, path)


def map_array(uri: str) -> np.ndarray:
    """The array at ``uri``, mapped into memory.

    A file of another store is copied first; the copy has no name any more once
    it is mapped and goes with the process.
    """
    path = local_path(uri)
    if path:
        return np.load(path, mmap_mode="r") if os.path.getsize(path) > 128 else np.load(path)
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    with tempfile.NamedTemporaryFile() as copy:
        with store.open_input_stream(path) as file:
            while block := file.read(16 << 20):
                copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r") if os.path.getsize(copy.name) > 128 else np.load(copy.name)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
