"""Read uploads from CSV files or raw line tables into DataFrames of forms and lines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.functions.expressions import look_up
from cardsieve.operators.skew import salted_join
from cardsieve.schema import TABLE_SCHEMAS
from cardsieve.session import parallelism, run_concurrently
from cardsieve.sources import files
from cardsieve.sources.csv_files import MAX_TASK_ROWS, read_records, with_file_order
from cardsieve.sources.scratch import materialize
from cardsieve.sources.tables import create_empty_df, read_table, create_small_df

MAX_LINE_ID = 2**63 - 1

# A compressed or multiline file is read by one task. Above this size, repartition it so that idle
# cores can share the parsing.
MAX_UNSPLIT_BYTES = 64 * 1024 * 1024
HANDED_BYTES_PER_TASK = 64 * 1024 * 1024
_UNSPLITTABLE_FILE_PATTERN = r"\.(deflate|gz|gzip|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class Submission:
    """An upload form. ``actual_file`` is a CSV file or a directory of part files ordered by name.

    The first part contains the header; the others may repeat it. Set ``multiline`` if quoted fields
    contain line breaks. Such files are not splittable, so large multiline uploads should use
    multiple parts. ``file_stamp`` is a fingerprint stored with the dataset to detect file changes.
    """

    upload_id: int
    actual_file: str | None
    file_name: str | None = None
    description: str | None = None
    multiline: bool = False
    file_stamp: str | None = None


@dataclass(frozen=True)
class Uploads:
    """Submitted forms and the raw lines of their files.

    ``forms`` has ``upload_id``, ``file_name``, ``description``, ``actual_file`` and
    ``header_line``, which is null if no file was attached. ``lines`` has ``upload_id``,
    ``line_text`` and ``line_id``, which increases in file order. ``lines`` may be a streaming
    DataFrame. If IDs were assigned while reading files, ``next_line_id`` is the next available ID.
    """

    forms: DataFrame
    lines: DataFrame
    next_line_id: int = 0
    source: _CsvSource | None = None

    def lines_of(self, upload_ids: Collection[int]) -> DataFrame:
        """Return the lines of the given uploads without reading other uploads' files."""
        if self.source:
            return self.source.lines(upload_ids)
        return self.lines.filter(F.col("upload_id").isin(list(upload_ids)))

    def only(self, upload_ids: Collection[int]) -> Uploads:
        """Return a copy filtered to ``upload_ids``."""
        forms_df = self.forms.filter(F.col("upload_id").isin(list(upload_ids)))
        return replace(self, forms=forms_df, lines=self.lines_of(upload_ids))


def read_upload_tables(spark: SparkSession, data_dir: str) -> Uploads:
    """Read uploads from the ``upload_files`` and ``upload_lines`` tables."""
    forms_df = read_table(spark, data_dir, "upload_files")
    return Uploads(
        forms_df.withColumn("actual_file", F.lit(None).cast("string")),
        read_table(spark, data_dir, "upload_lines"),
    )


def build_submissions(
    spark: SparkSession, pattern: str, multiline: bool = False
) -> list[Submission]:
    """Build a submission per path matching ``pattern``, numbered from 1 and named for its file."""
    paths = files.expand_glob(spark, pattern)
    if not paths:
        raise FileNotFoundError(f"no file matches {pattern}")
    return [
        Submission(upload_id, path, path.rpartition("/")[2], multiline=multiline)
        for upload_id, path in enumerate(paths, start=1)
    ]


def read_csv_uploads(
    spark: SparkSession, submissions: Sequence[Submission], first_line_id: int = 0
) -> Uploads:
    """Read uploads from CSV files, each with its own header. Files may be missing or empty.

    Part files are listed in a table, so there can be any number of them. They are read in a single
    scan, except for those that need multiline parsing or repartitioning.
    """
    attached = [
        s for s in submissions if s.actual_file and files.exists(spark, s.actual_file)
    ]
    parts_df = materialize(with_line_id_ranges(_list_part_files(spark, attached)))
    summaries = _summarize_uploads(parts_df)
    *first_ids, next_line_id = compute_line_id_offsets(
        [row.n_ids for row in summaries], first_line_id
    )
    forms_by_id = {form.upload_id: form for form in attached}

    def open_upload(index: int) -> _OpenUpload:
        summary = summaries[index]
        form = forms_by_id[summary.upload_id]
        unsplit_bytes = (
            summary.largest if form.multiline else summary.largest_compressed or 0
        )
        header_line = _read_header(parts_df, form, summary.first_part)
        return _OpenUpload(
            form, header_line, first_ids[index], summary.n_bytes, unsplit_bytes
        )

    uploads = run_concurrently(spark, open_upload, range(len(summaries)))
    headers = {upload.form.upload_id: upload.header_line for upload in uploads}
    forms_df = create_small_df(
        spark,
        [
            {**asdict(form), "header_line": headers.get(form.upload_id)}
            for form in submissions
        ],
        f"{TABLE_SCHEMAS['upload_files']}, actual_file string, file_stamp string",
    )
    source = _CsvSource(
        parts_df, [upload for upload in uploads if upload.header_line is not None]
    )
    return Uploads(forms_df, source.lines(headers), next_line_id, source)


def with_line_id_ranges(parts_df: DataFrame) -> DataFrame:
    """Add each part file's line ID count (``n_ids``) and offset in its upload (``n_ids_before``).

    Each part reserves one ID per byte of ``length``, plus the maximum number of rows per task.
    """
    n_ids = F.col("length") + MAX_TASK_ROWS
    running_total = F.sum(n_ids).over(Window.partitionBy("upload_id").orderBy("path"))
    return parts_df.withColumns({"n_ids": n_ids, "n_ids_before": running_total - n_ids})


def compute_line_id_offsets(id_counts: Sequence[int], first_line_id: int) -> list[int]:
    """Return the first line ID of each upload, followed by the next available ID.

    The ID space allows for about a billion files or eight exabytes.
    """
    offsets = list(accumulate(id_counts, initial=first_line_id))
    if offsets[-1] > MAX_LINE_ID:
        raise OverflowError(
            "the store has used up its row ids; load further files into a new one"
        )
    return offsets


@dataclass(frozen=True)
class _OpenUpload:
    """Upload scan metadata. ``unsplit_bytes`` is the size of the largest unsplittable part file."""

    form: Submission
    header_line: str | None
    first_id: int
    n_bytes: int
    unsplit_bytes: int


@dataclass(frozen=True)
class _CsvSource:
    parts: DataFrame
    uploads: Sequence[_OpenUpload]

    def lines(self, upload_ids: Collection[int]) -> DataFrame:
        """Read the lines of the given uploads, including headers, with one scan per read mode.

        An upload is repartitioned only if an unsplittable part file would skew the load onto one
        core. Parts that already keep all cores busy are parsed without repartitioning.
        """
        selected = [
            upload for upload in self.uploads if upload.form.upload_id in upload_ids
        ]
        n_cores = self.parts.sparkSession.sparkContext.defaultParallelism
        threshold = max(
            MAX_UNSPLIT_BYTES, sum(upload.n_bytes for upload in selected) / n_cores
        )
        scan_groups = defaultdict(list)
        for upload in selected:
            scan_groups[upload.form.multiline, upload.unsplit_bytes > threshold].append(
                upload
            )
        if not scan_groups:
            schema = StructType.fromDDL(TABLE_SCHEMAS["upload_lines"])
            return create_empty_df(self.parts.sparkSession, schema)
        return reduce(
            DataFrame.union, (self._scan(scan_groups[key], *key) for key in scan_groups)
        )

    def _scan(
        self, uploads: Sequence[_OpenUpload], multiline: bool, repartition: bool
    ) -> DataFrame:
        spark = self.parts.sparkSession
        records_df = read_records(
            spark, [upload.form.actual_file for upload in uploads], multiline
        )
        lines_df = with_file_order(records_df.toDF("line_text"))
        if repartition:
            # Keep adjacent lines in the same partition, since they usually share a month.
            block_id = F.shiftright("place_in_file", 14)
            # Scale the task count with the input size, so that sorting does not spill to disk.
            n_tasks = sum(upload.n_bytes for upload in uploads) // HANDED_BYTES_PER_TASK
            lines_df = lines_df.repartition(
                max(parallelism(spark), n_tasks), "source_file", block_id
            )
        first_ids = {upload.form.upload_id: upload.first_id for upload in uploads}
        first_id = look_up("upload_id", first_ids, "bigint") + F.col("n_ids_before")
        parts_df = self.parts.select(
            "upload_id", "source_file", first_id.alias("first_id")
        ).dropna()
        joined_df = salted_join(
            lines_df, parts_df, ["source_file"], spread_by="place_in_file"
        )
        line_id = (F.col("first_id") + F.col("place_in_file")).alias("line_id")
        return joined_df.select(line_id, "upload_id", "line_text")


def _list_part_files(
    spark: SparkSession, submissions: Sequence[Submission]
) -> DataFrame:
    """List each upload's non-empty files without reading their contents."""
    if not submissions:
        schema = "upload_id bigint, path string, source_file string, length bigint"
        return create_empty_df(spark, StructType.fromDDL(schema))
    roots = [
        {
            "upload_id": form.upload_id,
            "root": files.normalize_path(spark, form.actual_file),
        }
        for form in submissions
    ]
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [files.escape_glob(form.actual_file) for form in submissions]
    )
    segments = F.split("path", "/")
    ancestors = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i + 1), "/")
    )
    return (
        files_df.select("path", "length", F.input_file_name().alias("source_file"))
        .withColumn("root", F.explode(ancestors))
        .join(create_small_df(spark, roots, "upload_id bigint, root string"), "root")
        .select("upload_id", "path", "source_file", "length")
    )


def _summarize_uploads(parts_df: DataFrame) -> list[Row]:
    """Collect one row of part file statistics per upload, sorted by upload ID."""
    compressed_length = F.when(
        F.col("path").rlike(_UNSPLITTABLE_FILE_PATTERN), F.col("length")
    )
    summaries_df = parts_df.groupBy("upload_id").agg(
        F.sum("n_ids").alias("n_ids"),
        F.sum("length").alias("n_bytes"),
        F.min("path").alias("first_part"),
        F.max("length").alias("largest"),
        F.max(compressed_length).alias("largest_compressed"),
    )
    return sorted(summaries_df.collect())


def _read_header(parts_df: DataFrame, form: Submission, path: str | None) -> str | None:
    """Read the upload's first record, skipping part files that are empty once decompressed."""
    spark = parts_df.sparkSession
    while path and (line := files.read_first_line(spark, path)) is None:
        remaining_df = parts_df.filter(
            (F.col("upload_id") == form.upload_id) & (F.col("path") > path)
        )
        path = remaining_df.agg(F.min("path")).first()[0]
    if path and form.multiline and line.count('"') % 2:
        return read_records(spark, [path], multiline=True).first().value
    return line
