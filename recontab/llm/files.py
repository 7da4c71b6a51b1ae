"""Files that tasks write to the shared folder, next to Spark's own tables."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write ``folder/name`` under a passing name first, so that a task which is
    lost or runs twice never leaves half a file.  Spark's readers skip names
    that start with an underscore."""
    system, path = fs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))
    system.create_dir(path)
    passing = f"{path}/_{uuid.uuid4().hex}"
    with system.open_output_stream(passing) as out:
        out.write(content)
    system.move(passing, f"{path}/{name}")
