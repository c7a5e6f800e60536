"""Publish results to fixed paths for downstream tools that can only read from a known directory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from duebook.sources.files import Folder

_MARKER = "_PUBLISHED"


@contextmanager
def staged_publish(spark: SparkSession, target: str, *names: str) -> Iterator[str]:
    """Yield a staging directory for writing the subdirectories ``names``, then move them into ``target``.

    Readers see no changes until all writes finish, and none at all if the block raises. The previous
    version is kept under ``_editions`` for rollback. If a destination exists but was not published by
    this function, it is left untouched and ``FileExistsError`` is raised.
    """
    folder = Folder(spark, target)
    if unmanaged := [
        name
        for name in names
        if folder.holds(name) and not folder.holds(f"{name}/{_MARKER}")
    ]:
        raise FileExistsError(
            f"{folder.path} already holds {', '.join(unmanaged)}, which duebook did not publish"
        )
    version_dir = f"_editions/{uuid.uuid4().hex}"
    yield f"{folder.path}/{version_dir}/new"
    for name in names:
        folder.create_text(f"{version_dir}/new/{name}/{_MARKER}", "")
    for name in names:
        if folder.holds(name):
            folder.move(name, f"{version_dir}/replaced/{name}")
        folder.move(f"{version_dir}/new/{name}", name)
