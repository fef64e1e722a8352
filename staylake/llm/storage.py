"""Files that tasks read and write themselves."""

from __future__ import annotations

import re

import pyarrow.fs


def file_at(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds ``path`` and the path within it, for tasks that read or write files.

    A path without a scheme is a local one, as in local-mode sessions.
    """
    path = re.sub(r"^file:/+", "file:///", path)
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
