"""Files of own formats on the storage that executors share."""

from __future__ import annotations

import json
import uuid

from pyarrow import fs

#: Each commit adds a list ``_files-<id>.json``; ``_files.json`` is a plain list of names.
LIST = "_files"


class Folder:
    """A folder given by any path or URI that pyarrow can open (local, HDFS, S3, GCS)."""

    def __init__(self, uri: str):
        if uri.startswith("file:/") and not uri.startswith("file:///"):
            uri = "file:///" + uri[len("file:/"):].lstrip("/")
        self.system, self.path = fs.FileSystem.from_uri(uri)
        self.path = self.path.rstrip("/")

    def delete(self) -> None:
        self.system.delete_dir(self.path)

    def write(self, prefix: str, suffix: str, data: bytes) -> str:
        """Write a whole file under a name of its own, so that retried tasks don't meet."""
        name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        self.system.create_dir(self.path, recursive=True)
        with self.system.open_output_stream(f"{self.path}/{name}", compression=None) as out:
            out.write(data)
        return name

    def create(self, name: str):
        self.system.create_dir(self.path, recursive=True)
        return self.system.open_output_stream(f"{self.path}/{name}", compression=None)

    def open(self, name: str):
        return self.system.open_input_file(f"{self.path}/{name}")

    def commit(self, names: list[str], replace: bool = False) -> None:
        """List the files of tasks that succeeded; others are never read.

        With ``replace`` the lists that are there by now no longer count.
        """
        old = self._lists() if replace else []
        self.write(LIST, ".json", json.dumps({"files": sorted(names), "replaced": old}).encode())

    def committed(self, suffixes: tuple[str, ...]) -> list[str]:
        """The files of all lists that count, or those of ``unlisted``."""
        lists = {}
        for name in self._lists():
            with self.open(name) as file:
                found = json.loads(file.read())
            lists[name] = found if isinstance(found, dict) else {"files": found, "replaced": []}
        if not lists:
            return self.unlisted(suffixes)
        replaced = {name for found in lists.values() for name in found["replaced"]}
        return sorted({file for name, found in lists.items() if name not in replaced for file in found["files"]})

    def unlisted(self, suffixes: tuple[str, ...]) -> list[str]:
        """Every file with such a suffix in a folder without a list; none in one with a list."""
        return [] if self._lists() else [name for name in self._names() if name.endswith(suffixes)]

    def _lists(self) -> list[str]:
        return [name for name in self._names() if name.startswith(LIST) and name.endswith(".json")]

    def _names(self) -> list[str]:
        found = self.system.get_file_info(fs.FileSelector(self.path, allow_not_found=True))
        return sorted(f.base_name for f in found)
