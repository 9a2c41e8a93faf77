"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType


@contextmanager
def create_file(uri: str) -> Iterator[NativeFile]:
    """Write a file under another name first, so that it appears whole or not at all.

    A task that is run again, or twice at once, replaces the file by an equal one.
    """
    system, path = FileSystem.from_uri(uri)
    folder, name = path.rsplit("/", 1)
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}-{uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as out:
        yield out
    system.move(unfinished, path)


def open_file(uri: str) -> NativeFile:
    """Open a file for reading at any position."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)


def file_size(uri: str) -> int:
    system, path = FileSystem.from_uri(uri)
    info = system.get_file_info(path)
    if info.type != FileType.File:
        raise FileNotFoundError(uri)
    return info.size
