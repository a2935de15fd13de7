"""Versioned JSON manifests that list the Parquet folders of a table or model.

Data is always written to a new folder and only becomes visible once a manifest referencing it is
committed. A job that fails midway therefore leaves the committed state unchanged.
"""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from touchline import filesystem

_DATA_PREFIX = "data-"


def _manifest_path(root: str, version: int) -> str:
    return f"{root}/_manifests/{version:010d}.json"


def new_data_folder_name() -> str:
    """Generate a unique data folder name not yet referenced by any manifest."""
    return f"{_DATA_PREFIX}{uuid.uuid4().hex}"


def list_data_folders(spark: SparkSession, root: str) -> list[str]:
    """List the names of all data folders under ``root``, including unreferenced ones."""
    return sorted(
        name
        for name in filesystem.list_names(spark, root)
        if name.startswith(_DATA_PREFIX)
    )


def read_latest_manifest(spark: SparkSession, root: str) -> dict | None:
    """Return the latest manifest under ``root``, or ``None`` if there is none.

    Versions are contiguous, so a binary search finds the latest without listing the full history.
    """

    def is_missing(version: int) -> bool:
        return not filesystem.is_file(spark, _manifest_path(root, version))

    if filesystem.is_file(spark, root):
        return None
    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest_version = bisect_left(range(1, upper_bound), True, key=is_missing)
    return (
        json.loads(filesystem.read_text(spark, _manifest_path(root, latest_version)))
        if latest_version
        else None
    )


def commit(spark: SparkSession, root: str, content: dict, after: dict | None) -> None:
    """Write the manifest version following ``after``. Raise ``FileExistsError`` if another job already committed it."""
    version = after["version"] + 1 if after else 1
    filesystem.create_text_atomically(
        spark,
        _manifest_path(root, version),
        json.dumps({**content, "version": version}),
    )
