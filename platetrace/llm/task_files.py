"""Write custom-format files from tasks with the same commit guarantees as Spark tables.

Each task attempt writes uniquely named files to ``<folder>/_staging`` and returns one row per file.
Spark commits the rows of one attempt per task to ``<folder>/manifest``, and only the files listed
there are moved to ``<folder>/files``. Output of failed or losing speculative attempts is not read.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from platetrace.folders import Folder

MANIFEST = "manifest"
FILES = "files"
_STAGING = "_staging"


def open_file(path: str) -> pa.NativeFile:
    """Open a local path, or a URI on a filesystem that Arrow supports, for random access."""
    filesystem, file_path = _resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def stage_file(folder: str, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a staging file for this task and return its name and output stream.

    Names sort by partition id, then by ``file_index``.
    """
    name = f"{TaskContext.get().partitionId():08d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"
    filesystem, staging_dir = _resolve_filesystem(f"{folder}/{_STAGING}")
    filesystem.create_dir(staging_dir)
    return name, filesystem.open_output_stream(
        f"{staging_dir}/{name}", None, buffer_size=1 << 20
    )


def commit_files(staged_files: DataFrame, folder: Folder) -> DataFrame:
    """Evaluate ``staged_files`` to run the writes, publish each ``file`` and return the manifest.

    Fails if the folder already has a manifest. Readers must wait for ``files/_SUCCESS``.
    """
    staged_files.write.parquet(folder / MANIFEST)
    manifest = staged_files.sparkSession.read.schema(staged_files.schema).parquet(
        folder / MANIFEST
    )
    filesystem, base_path = _resolve_filesystem(folder.qualified)
    filesystem.create_dir(f"{base_path}/{FILES}")
    published = manifest.select("file").mapInArrow(
        partial(_publish_staged_files, folder.qualified), "file string"
    )
    published.write.format("noop").mode("append").save()
    filesystem.open_output_stream(f"{base_path}/{FILES}/_SUCCESS").close()
    return manifest


def _publish_staged_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(folder)
    for batch in batches:
        for name in batch["file"].to_pylist():
            target = f"{base_path}/{FILES}/{name}"
            if not filesystem.get_file_info(target).is_file:
                filesystem.move(f"{base_path}/{_STAGING}/{name}", target)
        yield batch


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
