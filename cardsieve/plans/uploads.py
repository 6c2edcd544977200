"""Validation, profiling and ingestion of raw uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.jobs import describe, ingest
from cardsieve.operators import uploads
from cardsieve.plans.inputs import SQL_N_FRAUD, SQL_N_NORMAL
from cardsieve.plans.profiling import SQL_LABEL_VALUES
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.store import DatasetStore
from cardsieve.sources.uploads import read_upload_tables

_SQL_WRITTEN_AS = {
    "transaction_id": ("BIGINT", r"[+-]?\d+"),
    "tx_datetime": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
    "customer_id": ("BIGINT", r"[+-]?\d+"),
    "terminal_id": ("BIGINT", r"[+-]?\d+"),
    "tx_amount": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity"),
    "tx_fraud": ("INT", r"[+-]?\d+"),
    "memo": ("TEXT", "(?s).+"),
}


def _sql_fields(line_column: str) -> str:
    return f"""[if(regexp_full_match(f, '(?s)".*"'), replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all({line_column} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""


def _sql_value(name: str) -> str:
    sql_type, pattern = _SQL_WRITTEN_AS[name]
    field = f"fields[list_position(lowered, '{name}')]"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {sql_type}), NULL)"


SQL_UPLOADS = f"""
WITH forms AS (
    SELECT *, {_sql_fields("header_line")} AS names, [lower(n) FOR n IN names] AS lowered,
           coalesce(names[1] = '', false) AS has_index,
           CASE WHEN header_line IS NULL THEN 'no_file'
                WHEN coalesce(length(file_name), 0) NOT BETWEEN 1 AND 50 THEN 'bad_name'
                WHEN length(description) > 400 THEN 'bad_description'
                ELSE 'ok' END AS status
    FROM upload_files),
lines AS (
    SELECT *, {_sql_fields("line_text")} AS fields
    FROM upload_lines JOIN forms USING (upload_id)
    WHERE replace(line_text, ' ', '') <> '' AND line_text <> header_line),
typed AS (
    SELECT *, {", ".join(f"{_sql_value(name)} AS {name}" for name in _SQL_WRITTEN_AS)},
           strftime(tx_datetime, '%m-%Y') AS tx_month
    FROM lines)"""


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's metadata and header, and report if it can be browsed and scored."""
    return uploads.validate_uploads(read_upload_tables(spark, data_dir))


VALIDATE_UPLOADS_SQL = f"""{SQL_UPLOADS}
SELECT upload_id, status,
       coalesce(array_to_string(
           [upper(n) FOR n IN ['customer_id', 'tx_amount', 'tx_datetime', 'tx_fraud']
            IF NOT list_contains(present, n)], ','), '') AS missing_columns,
       list_has_all(present, ['tx_datetime', 'customer_id', 'tx_fraud']) AS can_browse,
       list_has_all(present, ['tx_datetime', 'tx_amount']) AS can_score, has_index,
       (SELECT count(*) FROM upload_lines l WHERE l.upload_id = f.upload_id
        AND replace(line_text, ' ', '') <> '' AND line_text IS DISTINCT FROM header_line) AS n_lines
FROM (SELECT *, coalesce(lowered, []) AS present FROM forms) f"""


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed upload lines to the quarantine table and return them with their reasons."""
    destination = create_scratch_folder(spark, "quarantine")
    return ingest.quarantine_bad_lines(
        read_upload_tables(spark, data_dir), destination
    ).bad


_SQL_UNREADABLE = ", ".join(
    f"if({name} IS NULL AND fields[list_position(lowered, '{name}')] <> '', "
    f"list_position(lowered, '{name}'), NULL)"
    for name in _SQL_WRITTEN_AS
)
QUARANTINE_BAD_LINES_SQL = f"""{SQL_UPLOADS}
SELECT line_id, upload_id,
       CASE WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields'
            WHEN leftmost IS NOT NULL THEN 'bad_value' END AS reason,
       if(reason = 'bad_value', upper(names[leftmost]), NULL) AS bad_column, line_text
FROM (SELECT *, least({_SQL_UNREADABLE}) AS leftmost FROM typed) WHERE reason IS NOT NULL"""


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw upload, regardless of its schema."""
    profile_df = uploads.profile_uploads(read_upload_tables(spark, data_dir))
    leading_columns = ["upload_id", "n_rows", "n_columns", "has_null"]
    return profile_df.select(
        *leading_columns, *profile_df.drop(*leading_columns).columns
    )


PROFILE_UPLOADS_SQL = f"""{SQL_UPLOADS}
SELECT upload_id, count(line_id) AS n_rows, (len(f.names) - f.has_index::INT)::INT AS n_columns,
       count(*) FILTER (len(fields) < len(f.names)
           OR list_contains(fields[f.has_index::INT + 1 : len(f.names)], '')) > 0 AS has_null,
       {SQL_LABEL_VALUES} AS label_values, {SQL_N_FRAUD} AS n_fraud, {SQL_N_NORMAL} AS n_normal,
       100 * n_fraud / nullif(n_rows, 0) AS fraud_pct,
       100 * n_normal / nullif(n_rows, 0) AS normal_pct
FROM forms f LEFT JOIN typed USING (upload_id)
WHERE f.header_line IS NOT NULL GROUP BY upload_id, f.names, f.has_index"""


def store_own_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each accepted upload with its inferred schema, then profile the stored columns."""
    store = DatasetStore(spark, create_scratch_folder(spark, "store"))
    ingest.ingest_uploads(read_upload_tables(spark, data_dir), store)
    return describe.describe_columns(store).withColumnRenamed("dataset_id", "upload_id")


SQL_COLUMN_TYPES = rf"""{SQL_UPLOADS},
header AS (SELECT upload_id, unnest(names) AS name, generate_subscripts(names, 1) AS no FROM forms),
cells AS (
    SELECT upload_id, line_id, (no - 1)::INT AS column_no, name, nullif(fields[no], '') AS v,
           regexp_full_match(v, '[+-]?\d+') AS whole
    FROM header LEFT JOIN lines USING (upload_id)),
column_types AS (
    SELECT upload_id, column_no, if(name = '', '_c' || column_no, name) AS column_name,
           CASE count(v)
                WHEN 0 THEN 'string'
                WHEN count(try_cast(v AS INT)) FILTER (whole) THEN 'int'
                WHEN count(try_cast(v AS BIGINT)) FILTER (whole) THEN 'bigint'
                WHEN count(*) FILTER (regexp_full_match(v,
                    '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')) THEN 'double'
                WHEN count(*) FILTER (try_cast(v AS TIMESTAMP)::TEXT = v AND length(v) = 19)
                    THEN 'timestamp'
                WHEN count(*) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS data_type
    FROM cells GROUP BY upload_id, column_no, name)"""

STORE_OWN_COLUMNS_SQL = f"""{SQL_COLUMN_TYPES},
stored AS (
    SELECT *, if(data_type IN ('int', 'bigint', 'double'), try_cast(v AS DOUBLE), NULL) AS number,
           CASE WHEN data_type LIKE '%int' THEN try_cast(v AS BIGINT)::TEXT
                WHEN data_type = 'double' THEN (number + 0)::TEXT
                WHEN data_type = 'boolean' THEN lower(v) ELSE v END AS typed_value
    FROM cells JOIN column_types USING (upload_id, column_no) JOIN forms USING (upload_id)
    WHERE status = 'ok' AND NOT (has_index AND column_no = 0))
SELECT upload_id, column_no, column_name, data_type, count(line_id) AS n_rows,
       n_rows - count(v) AS n_null, count(DISTINCT typed_value) AS n_distinct,
       avg(number) AS mean_value
FROM stored GROUP BY upload_id, column_no, column_name, data_type"""
