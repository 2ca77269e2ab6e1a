"""Files that tasks write and read themselves, in any store that pyarrow can open."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it.

    Spark may write local folders as ``file:/folder``, which pyarrow doesn't take.
    """
    if local := re.match(r"(?:file:)?/+([^:]*)$", uri):
        return fs.LocalFileSystem(), f"/{local[1]}"
    return fs.FileSystem.from_uri(uri)
