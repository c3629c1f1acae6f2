"""Task-side file I/O on storage shared by all executors, for formats that Spark has no writer for.

Each task writes uniquely named files and records them in a manifest that Spark commits. Output from failed or
duplicate task attempts is therefore never listed, and a directory without a manifest is incomplete.
"""

import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from tillbeat.sources.files import Files

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def manifest_path(directory: str) -> str:
    """Return the path of the manifest table that lists the files in ``directory``."""
    return f"{directory}/manifest"


def resolve_uri(spark: SparkSession, directory: str) -> str:
    """Resolve a Spark-accessible directory to a fully qualified URI or local path that Arrow file systems accept."""
    scheme, _, path = Files(spark, directory).qualified(directory).partition(":")
    if scheme == "file":
        return path
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"


def resolve_output_uri(spark: SparkSession, output_dir: str) -> str:
    """Like ``resolve_uri``, but raise ``FileExistsError`` if a manifest exists, to protect committed output."""
    if Files(spark, output_dir).exists(manifest_path(output_dir)):
        raise FileExistsError(f"{output_dir} already has a manifest")
    return resolve_uri(spark, output_dir)


def unique_stem(part_number: int) -> str:
    """Generate a file stem that sorts by ``part_number`` and is unique across task attempts."""
    return f"{part_number:06d}-{uuid.uuid4().hex[:16]}"


class SharedFolder:
    """Task-side access to the shared directory at a given URI."""

    def __init__(self, uri: str):
        if uri.startswith("/"):
            self._system = fs.LocalFileSystem(use_mmap=True)
            self._path = uri
        else:
            self._system, self._path = fs.FileSystem.from_uri(uri)

    def create(self, name: str):
        """Create a file and return an uncompressed output stream."""
        self._system.create_dir(self._path)
        return self._system.open_output_stream(
            f"{self._path}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str):
        """Open a file for random access, using memory mapping on mounted file systems and range reads elsewhere."""
        return self._system.open_input_file(f"{self._path}/{name}")
