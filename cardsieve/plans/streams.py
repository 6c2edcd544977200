"""Plans that run a streaming job on the input tables and read back its output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.plans.inputs import SQL_LABEL_NAME, load_saved_model, sql_scored
from cardsieve.plans.uploads import SQL_UPLOADS
from cardsieve.schema import TRANSACTION_COLUMNS
from cardsieve.sources.scratch import create_scratch_folder
from cardsieve.sources.tables import stream_table
from cardsieve.sources.uploads import read_upload_tables
from cardsieve.streaming import feed, labels, loading

StreamStarter = Callable[..., StreamingQuery]
ResultReader = Callable[[SparkSession, str], DataFrame]

_SQL_MESSAGES = sql_scored("(SELECT DISTINCT * FROM transaction_feed)")


@dataclass(frozen=True)
class RunConfig:
    """Output location and trigger interval for a streaming job.

    The job resumes from its saved state at ``destination``, or starts in a new scratch folder if
    that is unset. If ``every`` is set, it triggers a micro-batch at that interval until stopped.
    Otherwise, it processes all available data and terminates.
    """

    destination: str | None = None
    every: str | None = None


ONCE = RunConfig()


def _run(
    spark: SparkSession,
    run: RunConfig,
    start: StreamStarter,
    read: ResultReader,
    *inputs: object,
) -> DataFrame:
    destination = run.destination or create_scratch_folder(spark, "stream")
    start(*inputs, destination, run.every).awaitTermination()
    return read(spark, destination)


def _run_feed_job(
    spark: SparkSession,
    data_dir: str,
    run: RunConfig,
    start: StreamStarter,
    read: ResultReader,
) -> DataFrame:
    message_stream = stream_table(spark, data_dir, "transaction_feed")
    return _run(
        spark, run, start, read, message_stream, load_saved_model(spark, data_dir)
    )


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Ingest a stream of CSV lines into a table partitioned by upload and month."""
    line_stream = stream_table(spark, data_dir, "upload_lines")
    uploads = replace(read_upload_tables(spark, data_dir), lines=line_stream)
    ingested_df = _run(spark, run, loading.start_ingest, loading.read_ingested, uploads)
    return ingested_df.select("line_id", "upload_id", *TRANSACTION_COLUMNS, "tx_month")


STREAM_INGEST_UPLOADS_SQL = f"""{SQL_UPLOADS}
SELECT line_id, upload_id, {", ".join(TRANSACTION_COLUMNS)}, tx_month
FROM typed WHERE status = 'ok'"""


def stream_class_distribution(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Update the monthly class distribution as transactions are ingested."""
    tx_stream = stream_table(spark, data_dir, "card_transactions")
    return _run(
        spark,
        run,
        loading.start_class_distribution,
        loading.read_class_distribution,
        tx_stream,
    )


STREAM_CLASS_DISTRIBUTION_SQL = f"""
SELECT strftime(tx_datetime, '%m-%Y') AS tx_month, tx_fraud, {SQL_LABEL_NAME} AS label_name,
       count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER (PARTITION BY tx_month) AS pct
FROM card_transactions WHERE tx_datetime IS NOT NULL AND tx_fraud IS NOT NULL
GROUP BY tx_month, tx_fraud"""


def stream_online_model(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Train an online fraud model on incoming labelled transactions and return its weights."""
    tx_stream = stream_table(spark, data_dir, "card_transactions")
    return _run(
        spark, run, loading.start_online_model, loading.read_online_weights, tx_stream
    )


def stream_score_feed(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Score transactions as they arrive, writing each prediction exactly once."""
    return _run_feed_job(
        spark, data_dir, run, feed.start_scoring, feed.read_predictions
    )


STREAM_SCORE_FEED_SQL = f"""
SELECT message_id, transaction_id, customer_id, p AS fraud_probability, prediction
FROM {_SQL_MESSAGES}"""


def stream_customer_risk(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Maintain each customer's running mean fraud probability and latest score."""
    return _run_feed_job(
        spark, data_dir, run, feed.start_customer_risk, feed.read_customer_risk
    )


STREAM_CUSTOMER_RISK_SQL = f"""
SELECT customer_id, count(*) AS n_scored, 100 - avg(100 * p) AS not_fraud, avg(100 * p) AS fraud,
       max(tx_datetime) AS last_time, last(100 * p ORDER BY tx_datetime, message_id) AS last_fraud
FROM {_SQL_MESSAGES} WHERE complete AND customer_id IS NOT NULL GROUP BY ALL"""


def stream_hourly_alerts(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Count transactions and alerts per event-time hour, reporting late messages separately."""
    return _run_feed_job(
        spark, data_dir, run, feed.start_hourly_alerts, feed.read_hourly_alerts
    )


STREAM_HOURLY_ALERTS_SQL = f"""
SELECT date_trunc('hour', tx_datetime) AS hour_start, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late AND prediction = 1) AS n_flagged,
       coalesce(sum(tx_amount) FILTER (NOT late AND prediction = 1), 0) AS flagged_amount
FROM (SELECT *, received_at > tx_datetime + INTERVAL 1 HOUR AS late FROM {_SQL_MESSAGES})
WHERE tx_datetime IS NOT NULL GROUP BY ALL"""


def stream_customer_bursts(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Detect transaction bursts per customer and report the maximum score in each burst."""
    return _run_feed_job(
        spark, data_dir, run, feed.start_customer_bursts, feed.read_customer_bursts
    )


STREAM_CUSTOMER_BURSTS_SQL = f"""
WITH gaps AS (
    SELECT *, tx_datetime > lag(tx_datetime) OVER (PARTITION BY customer_id ORDER BY tx_datetime)
              + INTERVAL 600 SECONDS AS starts_anew
    FROM {_SQL_MESSAGES} WHERE complete AND customer_id IS NOT NULL),
runs AS (
    SELECT *, count(*) FILTER (starts_anew) OVER history AS run
    FROM gaps WINDOW history AS (PARTITION BY customer_id ORDER BY tx_datetime))
SELECT customer_id, min(tx_datetime) AS first_time, max(tx_datetime) AS last_time,
       count(*) AS n_messages, sum(tx_amount) AS total_amount, max(p) AS max_probability
FROM runs GROUP BY customer_id, run HAVING n_messages >= 3"""


def stream_current_labels(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Maintain the latest label for each transaction, handling out-of-order reports."""
    report_stream = stream_table(spark, data_dir, "label_reports")
    return _run(
        spark,
        run,
        labels.start_current_labels,
        labels.read_current_labels,
        report_stream,
    )


STREAM_CURRENT_LABELS_SQL = """
SELECT transaction_id, report_id, reported_at, tx_fraud, count(*) OVER reports AS n_reports,
       count(DISTINCT tx_fraud) OVER reports > 1 AS disputed
FROM (SELECT DISTINCT * FROM label_reports WHERE tx_fraud IS NOT NULL)
WINDOW reports AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (reports ORDER BY reported_at DESC, report_id DESC) = 1"""


def stream_label_match(
    spark: SparkSession, data_dir: str, run: RunConfig = ONCE
) -> DataFrame:
    """Join streaming predictions to labels reported within the following 30 days."""
    return _run(
        spark,
        run,
        labels.start_label_match,
        labels.read_label_matches,
        stream_table(spark, data_dir, "transaction_feed"),
        stream_table(spark, data_dir, "label_reports"),
        load_saved_model(spark, data_dir),
    )


STREAM_LABEL_MATCH_SQL = f"""
SELECT message_id, report_id, transaction_id, prediction, tx_fraud,
       prediction = tx_fraud AS is_correct,
       (epoch_us(reported_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM {_SQL_MESSAGES} JOIN (SELECT DISTINCT * FROM label_reports) USING (transaction_id)
WHERE complete AND tx_fraud IN (0, 1)
  AND reported_at BETWEEN received_at AND received_at + INTERVAL 30 DAYS"""
