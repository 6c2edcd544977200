"""Write final outputs as plain directories that any reader can open and a rerun replaces."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources import files

# Readers skip directories whose names begin with an underscore.
REPLACED_DIR = "_replaced"

_SUCCESS = "_SUCCESS"


def replace_output(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the output at ``path`` with ``df`` and return a DataFrame that reads it back.

    Existing output stays in place until the new output is staged. The old files are then archived
    in ``_replaced``, subject to the owner's retention policy, before any new file is moved in, so
    readers never see a mix. Raises ``FileExistsError`` if the directory contains unrelated files.
    """
    spark = df.sparkSession
    path = str(path).rstrip("/")
    options = options or {}
    writer = df.write.format(file_format).options(**options).mode("append")
    if existing_files := _list_part_files(spark, path):
        run_id = uuid.uuid4().hex
        staging_dir = f"{path}/_draft-{run_id}"
        archive_dir = f"{path}/{REPLACED_DIR}/{run_id}"
        writer.save(staging_dir)
        _move_files(spark, [_SUCCESS, *existing_files], path, archive_dir)
        _move_files(
            spark, [*_list_part_files(spark, staging_dir), _SUCCESS], staging_dir, path
        )
        file_system, staging_path = files.resolve_hadoop_path(spark, staging_dir)
        file_system.delete(staging_path, True)
    else:
        writer.save(path)
    reader = spark.read.format(file_format).schema(df.schema).options(**options)
    return reader.load(files.escape_glob(path))


def _list_part_files(spark: SparkSession, path: str) -> list[str]:
    visible = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    if unexpected := [name for name in visible if not name.startswith("part-")]:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not an earlier output"
        )
    return visible


def _move_files(
    spark: SparkSession, names: list[str], source_dir: str, target_dir: str
) -> None:
    file_system, source_path = files.resolve_hadoop_path(spark, source_dir)
    _, target_path = files.resolve_hadoop_path(spark, target_dir)
    file_system.mkdirs(target_path)
    for name in names:
        source_file = source_path.suffix(f"/{name}")
        target_file = target_path.suffix(f"/{name}")
        if file_system.exists(source_file) and not file_system.rename(
            source_file, target_file
        ):
            raise OSError(f"{source_file} could not be moved to {target_dir}")
