"""Binary files that tasks write to and read from the shared folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path of a URI such as ``file:///x``, ``hdfs://...`` or ``/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """A new file under ``folder`` and its open stream.

    Every attempt of a task writes under names of its own, and only the names
    that a finished task returns are ever read. So a retried or speculative
    task cannot damage the files of another attempt.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)
