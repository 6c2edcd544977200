"""Validation, parsing and profiling of raw CSV uploads.

Each upload has its own header. Headers are parsed once per upload and joined to the lines, so any
number of uploads can be read in a single scan and no upload is confined to a single task.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.csv_text import parse, split_fields
from cardsieve.functions.expressions import all_of, prevent_pushdown
from cardsieve.functions.labels import LABEL
from cardsieve.functions.times import month_key
from cardsieve.operators.features import with_tx_month
from cardsieve.operators.profile import profile_groups
from cardsieve.operators.skew import salted_join
from cardsieve.schema import (
    MAX_DESCRIPTION_LENGTH,
    MAX_NAME_LENGTH,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)
from cardsieve.sources.layouts import (
    Layout,
    SourceColumn,
    standard_column,
    typed_fields,
)
from cardsieve.sources.uploads import Uploads

logger = logging.getLogger(__name__)

REQUIRED_BROWSE_COLUMNS = ("tx_datetime", "customer_id", LABEL)
REQUIRED_SCORING_COLUMNS = ("tx_datetime", "tx_amount")

# Candidate types for schema inference. Numeric types are ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "boolean", "string")


def form_status() -> Column:
    """Return the form's status: ``no_file``, ``bad_name``, ``bad_description`` or ``ok``."""
    name_length = F.coalesce(F.length("file_name"), F.lit(0))
    return (
        F.when(F.col("header_line").isNull(), "no_file")
        .when(~name_length.between(1, MAX_NAME_LENGTH), "bad_name")
        .when(F.length("description") > MAX_DESCRIPTION_LENGTH, "bad_description")
        .otherwise("ok")
    )


def filter_accepted_uploads(uploads: Uploads) -> Uploads:
    """Keep the uploads whose form passes validation."""
    return replace(uploads, forms=uploads.forms.filter(form_status() == "ok"))


def split_by_required_columns(
    uploads: Uploads, required_columns: tuple[str, ...], purpose: str
) -> tuple[Uploads, DataFrame]:
    """Return the uploads that have all ``required_columns`` and the forms of files that do not.

    Rejected forms include ``missing_columns``, and each is logged as not being ``purpose``.
    """
    forms_with_header = uploads.forms.filter(F.col("header_line").isNotNull())
    missing = _missing_columns(required_columns).alias("missing_columns")
    checked = _with_layout(forms_with_header).select(
        *forms_with_header.columns, missing
    )
    rejected = checked.filter(F.col("missing_columns") != "")
    for form in rejected.select(
        "upload_id", "actual_file", "missing_columns"
    ).collect():
        file = form.actual_file or f"upload {form.upload_id}"
        logger.warning("%s is not %s: it lacks %s", file, purpose, form.missing_columns)
    return (
        replace(uploads, forms=checked.filter(F.col("missing_columns") == "")),
        rejected,
    )


def validate_uploads(uploads: Uploads) -> DataFrame:
    """Report each upload's status, missing columns, supported operations and data line count."""
    lines = _join_forms(uploads.lines, uploads.forms).filter(
        ~_is_blank_or_header(F.col("header_line"))
    )
    counts = lines.groupBy("upload_id").count()
    checked = _with_layout(uploads.forms).join(counts, "upload_id", "left")
    return checked.select(
        "upload_id",
        form_status().alias("status"),
        _missing_columns(REQUIRED_BROWSE_COLUMNS + REQUIRED_SCORING_COLUMNS).alias(
            "missing_columns"
        ),
        all_of(_column_position(name) >= 0 for name in REQUIRED_BROWSE_COLUMNS).alias(
            "can_browse"
        ),
        all_of(_column_position(name) >= 0 for name in REQUIRED_SCORING_COLUMNS).alias(
            "can_score"
        ),
        "has_index",
        F.coalesce("count", F.lit(0)).alias("n_lines"),
    )


def parse_transactions(uploads: Uploads) -> DataFrame:
    """Parse each data line into a transaction. Missing, empty or malformed fields become null.

    The index column is dropped. Unrecognized columns are kept as strings in ``extra_columns``.
    """
    parsed = _with_parsed_values(
        _with_fields(_data_lines(uploads.lines, _with_full_layout(uploads.forms)))
    )
    return parsed.select(
        "line_id", "upload_id", *TRANSACTION_COLUMNS, "tx_month", "extra_columns"
    )


def parse_source_columns(lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse the data lines of uploads that share a ``layout`` into typed rows for storage."""
    data_lines = lines.filter(~_is_blank_or_header(F.lit(layout.header_line)))
    parsed = _with_fields(data_lines).select(
        F.col("line_id").alias("row_id"),
        F.col("upload_id").alias("dataset_id"),
        *typed_fields(layout.columns, F.col("fields")),
    )
    return parsed.withColumn(
        "tx_month", month_key(standard_column(parsed, "tx_datetime"))
    )


def group_uploads_by_layout(uploads: Uploads) -> dict[Layout, tuple[int, ...]]:
    """Group upload IDs by header and inferred column types."""
    columns_by_upload = defaultdict(tuple)
    ids_by_layout = defaultdict(tuple)
    for upload_id, column_no, name, data_type, *header in sorted(
        _typed_columns(uploads).collect()
    ):
        column = SourceColumn(
            column_no, name, data_type.replace("timestamp", "timestamp_ntz")
        )
        columns_by_upload[(upload_id, *header)] += (column,)
    for (upload_id, header_line, has_index), column in columns_by_upload.items():
        ids_by_layout[Layout(header_line, column[has_index:])] += (upload_id,)
    return dict(ids_by_layout)


def parse_lines_with_cells(uploads: Uploads) -> DataFrame:
    """Like :func:`parse_transactions`, with named columns' raw text in ``cells``, null if empty."""

    def build_cell(name: Column, position: Column) -> Column:
        text = parse(F.get("fields", position), "string")
        return F.when(
            name != "", F.struct(name.alias("column_name"), text.alias("cell_text"))
        )

    header = split_fields(F.col("header_line"))
    forms = _with_full_layout(uploads.forms).withColumn("header", header)
    parsed = _with_parsed_values(_with_fields(_data_lines(uploads.lines, forms)))
    cells = F.array_compact(F.transform("header", build_cell)).alias("cells")
    return parsed.select("line_id", "upload_id", *TRANSACTION_COLUMNS, cells)


def validate_lines(uploads: Uploads) -> DataFrame:
    """Return every line with its parsed values and an ``outcome``: ``good``, ``bad`` or ``skipped``.

    A bad line has a ``reason``: ``too_few_fields``, ``too_many_fields``, or ``bad_value`` with the
    leftmost malformed column in ``bad_column``. Blank lines, repeated headers and lines from an
    upload without a header are skipped.
    """
    lines = _join_forms(uploads.lines, _with_full_layout(uploads.forms), "left")
    parse_errors = [
        F.when(
            F.col(name).isNull() & (_raw_field(name) != ""),
            F.struct(
                _column_position(name).alias("position"),
                F.lit(name.upper()).alias("name"),
            ),
        )
        for name in TRANSACTION_COLUMNS
    ]
    n_fields = F.size("fields")
    n_columns = F.size("names")
    bad_column = F.when(n_fields == n_columns, F.least(*parse_errors)["name"])
    reason = (
        F.when(n_fields < n_columns, "too_few_fields")
        .when(n_fields > n_columns, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_value")
    )
    outcome = F.when(F.col("reason").isNull(), "good").otherwise("bad")
    validated = (
        _with_parsed_values(_with_fields(lines))
        .withColumn("bad_column", bad_column)
        .withColumn("reason", reason)
        .withColumn(
            "outcome",
            prevent_pushdown(F.when(_is_data_line(), outcome).otherwise("skipped")),
        )
    )
    outcome_columns = [
        "line_id",
        "upload_id",
        "outcome",
        "reason",
        "bad_column",
        "line_text",
    ]
    return validated.select(
        *outcome_columns, *TRANSACTION_COLUMNS, "tx_month", "extra_columns"
    )


def infer_column_types(uploads: Uploads) -> DataFrame:
    """Return each upload's columns with their position and the narrowest type fitting all values."""
    return _typed_columns(uploads).drop("header_line", "has_index")


def profile_uploads(uploads: Uploads) -> DataFrame:
    """Profile every upload that has a header, regardless of its schema."""
    n_columns = F.size("names") - F.col("has_index").cast("int")
    data_fields = F.slice("fields", F.col("has_index").cast("int") + 1, n_columns)
    has_null = (F.size(data_fields) < n_columns) | F.array_contains(data_fields, "")
    label = parse(_raw_field(LABEL), TRANSACTION_TYPES[LABEL])
    forms_with_header = _with_layout(uploads.forms).filter(
        F.col("header_line").isNotNull()
    )
    lines = _with_fields(_data_lines(uploads.lines, forms_with_header))
    parsed = lines.withColumns({LABEL: label, "has_null": has_null})
    column_counts = forms_with_header.select("upload_id", n_columns.alias("n_columns"))
    return profile_groups(column_counts, parsed, "upload_id")


def _typed_columns(uploads: Uploads) -> DataFrame:
    text, bigint_value = F.col("text"), F.col("whole")
    narrowest_type = (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(bigint_value.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(parse(text, "double").isNotNull(), INFERRED_TYPES.index("double"))
        .when(
            parse(text, "timestamp_ntz").isNotNull(), INFERRED_TYPES.index("timestamp")
        )
        .when(parse(text, "boolean").isNotNull(), INFERRED_TYPES.index("boolean"))
        .otherwise(INFERRED_TYPES.index("string"))
    )
    cells = (
        _data_lines(uploads.lines, uploads.forms)
        .select("upload_id", F.posexplode(split_fields(F.col("line_text"))))
        .toDF("upload_id", "column_no", "text")
        .filter(text != "")
        .withColumn("whole", parse(text, "bigint"))
        .withColumn("type_no", narrowest_type)
    )
    widest_type = F.max("type_no")
    is_compatible = (widest_type <= INFERRED_TYPES.index("double")) | (
        widest_type == F.min("type_no")
    )
    data_type = F.when(is_compatible, F.get(F.lit(list(INFERRED_TYPES)), widest_type))
    column_types = cells.groupBy("upload_id", "column_no").agg(
        data_type.alias("data_type")
    )
    join_keys = ["upload_id", "column_no"]
    header_columns = ["header_line", "has_index"]
    columns = _with_header_names(uploads.forms).select(
        "upload_id",
        *header_columns,
        F.posexplode("names").alias("column_no", "column_name"),
    )
    typed = columns.join(column_types, join_keys, "left").fillna(
        {"data_type": "string"}
    )
    return typed.select(*join_keys, "column_name", "data_type", *header_columns)


def _with_layout(forms: DataFrame) -> DataFrame:
    """Add the header's ``names``, ``has_index`` and each known column's position (-1 if missing)."""
    header = F.col("header_line")
    lowercase_names = split_fields(
        F.translate(header, ascii_uppercase, ascii_lowercase)
    )
    positions = {
        f"position_of_{name}": F.nvl(F.array_position("lowered", name), F.lit(0)).cast(
            "int"
        )
        - 1
        for name in TRANSACTION_COLUMNS
    }
    with_positions = forms.withColumn(
        "lowered", prevent_pushdown(lowercase_names)
    ).withColumns(positions)
    return _with_header_names(with_positions.drop("lowered"))


def _with_header_names(forms: DataFrame) -> DataFrame:
    raw_names = split_fields(F.col("header_line"))
    names = F.transform(
        raw_names,
        lambda name, i: F.when(name == "", F.concat(F.lit("_c"), i)).otherwise(name),
    )
    return forms.withColumns(
        {"names": names, "has_index": F.get(raw_names, 0).eqNullSafe("")}
    )


def _with_full_layout(forms: DataFrame) -> DataFrame:
    """Add the layout columns and ``extra_positions``, a map of unrecognized columns to positions."""

    def build_extra_entry(name: Column, position: Column) -> Column:
        is_extra = ~position.isin(*map(_column_position, TRANSACTION_COLUMNS))
        is_index = F.col("has_index") & (position == 0)
        is_duplicate = F.array_position("names", name) <= position
        key = F.when(is_duplicate, F.concat(name, F.lit("#"), position)).otherwise(name)
        return F.when(is_extra & ~is_index, F.struct(key, position))

    entries = F.array_compact(F.transform("names", build_extra_entry))
    return _with_layout(forms).withColumn(
        "extra_positions", F.map_from_entries(entries)
    )


def _column_position(name: str) -> Column:
    return F.col(f"position_of_{name}")


def _missing_columns(required_columns: tuple[str, ...]) -> Column:
    missing = [
        F.when(_column_position(name) < 0, name.upper())
        for name in sorted(set(required_columns))
    ]
    return F.concat_ws(",", *missing)


def _is_blank_or_header(header_line: Column) -> Column:
    return (F.trim("line_text") == "") | F.col("line_text").eqNullSafe(header_line)


def _is_data_line() -> Column:
    return F.col("header_line").isNotNull() & ~_is_blank_or_header(F.col("header_line"))


def _join_forms(lines: DataFrame, forms: DataFrame, how: str = "inner") -> DataFrame:
    return salted_join(lines, forms, ["upload_id"], how, spread_by="line_id")


def _data_lines(lines: DataFrame, forms: DataFrame) -> DataFrame:
    return _join_forms(lines, forms).filter(_is_data_line())


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split_fields(F.col("line_text")))


def _raw_field(name: str) -> Column:
    return F.get("fields", _column_position(name))


def _with_parsed_values(lines: DataFrame) -> DataFrame:
    values = {
        name: parse(_raw_field(name), dtype)
        for name, dtype in TRANSACTION_TYPES.items()
    }
    values["extra_columns"] = F.transform_values(
        "extra_positions",
        lambda _, position: parse(F.get("fields", position), "string"),
    )
    return with_tx_month(lines.withColumns(values))
