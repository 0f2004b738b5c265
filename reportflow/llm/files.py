"""Files that tasks write themselves, in any store that Arrow can reach."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path, and the path within it."""
    return fs.FileSystem.from_uri(uri) if ":/" in uri else (fs.LocalFileSystem(), uri)


class NewFile:
    """A file that appears under its name only once it is complete.

    It is written under a temporary name of its own and then renamed. A task that is run again
    replaces the file by an equal one; what a lost task leaves behind has a temporary name that
    no manifest lists.
    """

    def __init__(self, folder: str, name: str):
        self.store, root = open_store(folder)
        self.store.create_dir(root, recursive=True)
        self.path = f"{root}/{name}"
        self.uri = f"{folder}/{name}"
        self._temporary = f"{self.path}.{uuid.uuid4().hex}.tmp"
        self._stream = self.store.open_output_stream(self._temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._stream.close()
        self.store.move(self._temporary, self.path)
