"""Local, HDFS and object store file access that works on both the driver and executors."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI or absolute path to a file system and path."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def is_file(location: str) -> bool:
    """Return whether `location` is a regular file."""
    file_system, path = resolve_filesystem(location)
    return file_system.get_file_info(path).is_file


def get_file_version(location: str) -> str:
    """Return a version string based on a file's size and modification time."""
    file_system, path = resolve_filesystem(location)
    info = file_system.get_file_info(path)
    return f"{info.size}-{info.mtime_ns}"


class Folder:
    """A folder with atomic file writes. Each instance writes one file at a time.

    Temp files go in `draft_dir` if they can be renamed from there, so even a killed task leaves
    no partial files in this folder. Otherwise, a hidden temp file is created next to the target.
    """

    def __init__(self, location: str, draft_dir: str | None = None):
        self.file_system, self.path = resolve_filesystem(location)
        self._drafts = draft_dir and resolve_filesystem(draft_dir)
        self._draft_paths: dict[str, str] = {}
        self._draft_name = f".{uuid.uuid4().hex}.tmp"

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        selector = fs.FileSelector(self.path, allow_not_found=True)
        return sorted(
            info.base_name for info in self.file_system.get_file_info(selector)
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        return self.file_system.open_input_file(self._child(name))

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with self.open(name) as source:
            return source.read()

    def write(self, name: str, content: bytes) -> None:
        """Create or replace a small file."""
        with self.writer(name) as target:
            target.write(content)

    @contextmanager
    def writer(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temp file that is renamed to `name` on success.

        Each `Folder` has its own temp file, so retried and speculative tasks do not conflict.
        """
        target = self._child(name)
        parent = posixpath.dirname(target)
        if parent not in self._draft_paths:
            self.file_system.create_dir(parent)
            self._draft_paths[parent] = (
                f"{self._draft_folder(parent)}/{self._draft_name}"
            )
        temp_path = self._draft_paths[parent]
        stream = self.file_system.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
            self.file_system.move(temp_path, target)
        except Exception:
            self.file_system.delete_file(temp_path)
            raise

    def extend(self, name: str, offset: int, chunks: Iterable[bytes]) -> bool:
        """Write `chunks` in place at `offset`, or return False if the file system cannot do so.

        Local and mounted files are overwritten from that offset, so retries are idempotent. Other
        file systems can at best append, which is only correct if the file size equals `offset`.
        """
        path = self._child(name)
        if isinstance(self.file_system, fs.LocalFileSystem):
            with open(path, "r+b") as target:
                target.seek(offset)
                target.writelines(chunks)
                target.truncate()
            return True
        if self.file_system.get_file_info(path).size != offset:
            return False
        try:
            stream = self.file_system.open_append_stream(path, compression=None)
        except NotImplementedError:
            return False
        with stream:
            stream.writelines(chunks)
        return True

    def _draft_folder(self, parent: str) -> str:
        if not self._drafts or not self.file_system.equals(self._drafts[0]):
            return parent
        temp_dir = self._drafts[1]
        self.file_system.create_dir(temp_dir)
        is_local = isinstance(self.file_system, fs.LocalFileSystem)
        return (
            parent
            if is_local and os.stat(temp_dir).st_dev != os.stat(parent).st_dev
            else temp_dir
        )

    def _child(self, name: str) -> str:
        if any(segment in ("", ".", "..") for segment in name.split("/")):
            raise ValueError(f"{name!r} does not name a file inside {self.path}")
        return f"{self.path}/{name}"


class BulkFolder(Folder):
    """A folder for many tasks writing small files concurrently. Use it as a context manager.

    Creating a file locks its directory, so writers that share a temp directory block each other.
    Each instance uses its own hidden temp directory, created on first write and removed on exit.
    """

    def __init__(self, location: str, draft_dir: str | None = None):
        super().__init__(location, f"{draft_dir or location}/.{uuid.uuid4().hex}.tmp")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        file_system, temp_dir = self._drafts
        if any(
            posixpath.dirname(temp_path) == temp_dir
            for temp_path in self._draft_paths.values()
        ):
            file_system.delete_dir(temp_dir)

    def write(self, name: str, content: bytes) -> None:
        """Create or replace a small file, bypassing Arrow streams on local or mounted storage."""
        target = self._child(name)
        temp_path = self._draft_paths.get(posixpath.dirname(target))
        if temp_path is None or not isinstance(self.file_system, fs.LocalFileSystem):
            return super().write(name, content)
        stream = open(temp_path.encode(), "wb")
        try:
            with stream:
                stream.write(content)
            os.replace(temp_path.encode(), target.encode())
        except Exception:
            self.file_system.delete_file(temp_path)
            raise


def bind_folder_to_source(folder: str, source: str) -> None:
    """Bind a job folder to one source, since its stored progress is only valid for that source."""
    state_folder = Folder(folder)
    if "_source" not in state_folder.names():
        state_folder.write("_source", source.encode())
    elif (bound_source := state_folder.read("_source").decode()) != source:
        raise ValueError(f"the job in {folder} follows {bound_source}, not {source}")


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a uniquely named staging folder under `parent` and delete it on exit."""
    location = f"{parent}/_staging-{uuid.uuid4().hex}"
    file_system, path = resolve_filesystem(location)
    file_system.create_dir(path)
    try:
        yield location
    finally:
        file_system.delete_dir(path)
