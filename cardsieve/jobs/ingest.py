"""Ingest uploads into the dataset store and quarantine malformed lines."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.uploads import (
    form_status,
    validate_lines,
    parse_source_columns,
    group_uploads_by_layout,
)
from cardsieve.session import run_concurrently
from cardsieve.sources import files
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.uploads import Submission, Uploads, read_csv_uploads
from cardsieve.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class UploadRejectedError(ValueError):
    """Raised when an upload has no file, or has an invalid name or description."""


@dataclass(frozen=True)
class QuarantineResult:
    """Rows written by :func:`quarantine_bad_lines`, with line counts per outcome."""

    good: DataFrame
    bad: DataFrame
    n_good: int
    n_bad: int
    n_skipped: int


def ingest_uploads(uploads: Uploads, store: DatasetStore) -> dict[int, str]:
    """Store each valid upload as a dataset with the same id, and return every upload's status.

    One scan infers column types, and a second writes each upload with its own schema. Uploads
    already stored are skipped, so reruns are idempotent. Line ids become ``row_id`` values to
    preserve file order, so read subsequent files with line ids starting at ``store.next_row_id``.
    """
    statuses = {}
    status_df = uploads.forms.select("upload_id", "actual_file", form_status())
    for upload_id, path, status in status_df.collect():
        statuses[upload_id] = status
        if status != "ok":
            logger.warning("%s is refused: %s", path or f"upload {upload_id}", status)
    pending_ids = {
        key for key, status in statuses.items() if status == "ok"
    } - store.dataset_ids
    new_uploads = uploads.only(pending_ids)
    ids_by_layout = group_uploads_by_layout(new_uploads)
    tables = run_concurrently(
        store.spark,
        lambda layout: parse_source_columns(
            new_uploads.lines_of(ids_by_layout[layout]), layout
        ),
        ids_by_layout,
    )
    records = new_uploads.forms.withColumnRenamed("upload_id", "dataset_id")
    store.add(records, dict(zip(ids_by_layout.values(), tables)), uploads.next_line_id)
    return statuses


def assign_dataset_ids(
    submissions: Sequence[Submission], store: DatasetStore
) -> list[Submission]:
    """Assign each submission its file's existing dataset id, or a new id if it has none.

    This allows an inbox to be reprocessed as new files arrive. If a file has changed since
    ingestion, its dataset is deleted so that it is re-ingested under a new id.
    """
    fingerprints = {
        sub.actual_file: files.file_fingerprint(store.spark, sub.actual_file)
        for sub in submissions
    }
    ids_by_path = {}
    for record in store.records.read().collect() if store.records.exists else ():
        if fingerprints.get(record.actual_file, record.file_stamp) == record.file_stamp:
            ids_by_path[record.actual_file] = record.dataset_id
        else:
            logger.warning("%s has changed and is loaded again", record.actual_file)
            store.delete(record.dataset_id)
    new_paths = [path for path in fingerprints if path not in ids_by_path]
    ids_by_path |= {
        path: dataset_id
        for dataset_id, path in enumerate(new_paths, start=store.next_id)
    }
    return [
        replace(
            sub,
            upload_id=ids_by_path[sub.actual_file],
            file_stamp=fingerprints[sub.actual_file],
        )
        for sub in submissions
    ]


def ingest_dataset(
    spark: SparkSession,
    source: str,
    destination: str,
    name: str,
    description: str | None = None,
    multiline: bool = False,
) -> int:
    """Ingest the CSV at ``source`` into the store at ``destination`` and return its dataset id.

    Resubmitting an unchanged file with the same name and description returns the existing id.
    """
    if not files.exists(spark, source):
        raise UploadRejectedError(f"{source} is refused: no_file")
    store = DatasetStore(spark, destination)
    fingerprint = files.file_fingerprint(spark, source)
    submission = Submission(
        store.next_id, source, name, description, multiline, fingerprint
    )
    existing_id = store.find(
        actual_file=source,
        file_stamp=fingerprint,
        file_name=name,
        description=description,
    )
    if existing_id is not None:
        return existing_id
    upload = read_csv_uploads(spark, [submission], store.next_row_id)
    status = ingest_uploads(upload, store)[submission.upload_id]
    if status != "ok":
        raise UploadRejectedError(f"{source} is refused: {status}")
    return submission.upload_id


def quarantine_bad_lines(uploads: Uploads, destination: str) -> QuarantineResult:
    """Validate all lines and write them to a table at ``destination``, partitioned by ``outcome``.

    ``good`` holds typed rows, and ``bad`` holds quarantined lines with their raw text and rejection
    reason. A single write populates both, so each line is parsed once and the partitions stay
    consistent after an interruption. Raises ``RuntimeError`` if the ``good``, ``bad`` and
    ``skipped`` counts do not add up to the input line count.
    """
    outcome = F.col("outcome")
    error_cols = ["reason", "bad_column", "line_text"]
    validated = validate_lines(uploads)
    table = VersionedTable(
        validated.sparkSession, destination, partition_by=["outcome"]
    )
    table.replace(
        validated.withColumns(
            {c: F.when(outcome == "bad", F.col(c)) for c in error_cols}
        )
    )

    written_counts = Counter(dict(table.read().groupBy(outcome).count().collect()))
    n_read = uploads.lines.count()
    if written_counts.total() != n_read:
        raise RuntimeError(
            f"{n_read} lines were read, but those written are {dict(written_counts)}"
        )
    logger.info("%d lines were read: %s", n_read, dict(written_counts))
    return QuarantineResult(
        good=table.read(["good"]).drop("outcome", *error_cols),
        bad=table.read(["bad"]).select("line_id", "upload_id", *error_cols),
        n_good=written_counts["good"],
        n_bad=written_counts["bad"],
        n_skipped=written_counts["skipped"],
    )
