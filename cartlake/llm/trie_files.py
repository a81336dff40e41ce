"""Stores tries and their values as files in a shared folder for tasks to write and memory-map."""

import re
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from cartlake.llm.elias_fano import BitArray, Trie


def write_trie(path: str, trie: Trie, values: Sequence[np.ndarray]) -> None:
    """Write a trie and its values atomically, so duplicate task attempts are safe."""
    bit_arrays = [*trie.to_arrays(), *map(BitArray.of, values)]
    batch = pa.record_batch(
        {
            "in_trie": [
                i < len(bit_arrays) - len(values) for i in range(len(bit_arrays))
            ],
            "count": [array.count for array in bit_arrays],
            "width": [array.width for array in bit_arrays],
            "data": pa.array(
                [array.data.tobytes() for array in bit_arrays], pa.large_binary()
            ),
        }
    )
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    file_system.move(temp_path, fs_path)


def open_trie(path: str) -> tuple[Trie, list[BitArray]] | None:
    """Load a trie and its values, or return None if the folder exists but the file does not.

    Files on a mounted file system are memory-mapped; files in a remote store are downloaded.
    """
    file_system, fs_path = _resolve_filesystem(path)
    if file_system.get_file_info(fs_path).type == fs.FileType.NotFound:
        if (
            file_system.get_file_info(fs_path.rpartition("/")[0]).type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(
                f"the folder of {path} cannot be seen from this executor"
            )
        return None
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else file_system.open_input_file(fs_path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    trie_arrays, values = [], []
    for in_trie, count, width, data in zip(*batch.columns):
        array = BitArray(
            count.as_py(), width.as_py(), np.frombuffer(data.as_buffer(), np.uint8)
        )
        (trie_arrays if in_trie.as_py() else values).append(array)
    return Trie.from_arrays(trie_arrays), values


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and the path within it."""
    return fs.FileSystem.from_uri(
        re.sub(r"^file:/+", "/", re.sub(r"^s3a:", "s3:", path))
    )
