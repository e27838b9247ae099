"""Binary files in shared storage, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of ``uri`` (local, hdfs, s3, gs, ...)."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def open_output(uri: str):
    """A new file at ``uri``; its folder is made where the store has folders."""
    system, path = open_file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str):
    system, path = open_file_system(uri)
    return system.open_input_file(path)
