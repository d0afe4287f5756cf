"""Whole files in the folder that all executors share, on any store that Arrow can open."""

from __future__ import annotations

from pyarrow import fs


def write_shared(path: str, data: bytes) -> None:
    """Write a file at once; a repeated task replaces it with the same bytes."""
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{id(data):x}.part"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, name)


def read_shared(path: str) -> bytes:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as source:
        return source.read()
