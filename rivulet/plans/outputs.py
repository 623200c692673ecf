"""Jobs whose point is their output: text files, CSV per micro-batch,
delimited input, and text lines read from a growing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.parse import parse_delimited
from rivulet.plans.words import RUNNING_WORD_COUNT_SQL, running_token_counts, tokens
from rivulet.session import work_dir
from rivulet.sinks.files import CSV_OPTIONS, claim_folder, write_text_lines
from rivulet.sources.tables import read_table, stream_folder, stream_table
from rivulet.streaming import runner

ORDER_FIELDS = [("time_ms", "long"), ("uid", "string"), ("pid", "string"), ("money", "double")]


def text_file_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write every line of text_lines to a new folder (nulls as 'null') and read the lines back."""
    out = work_dir(spark, "text_file_sink")
    write_text_lines(read_table(spark, folder, "text_lines"), "line", out)
    return spark.read.schema("value string").text(out)


def csv_running_count_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every running word-count tuple written as CSV per micro-batch into a new folder, read back.

    The folder is claimed first (the job fails if it exists); each
    micro-batch then lands in its own ``_batch=<id>`` subfolder, visible once
    the batch is processed, and a replayed batch rewrites only its own files.
    """
    base = work_dir(spark, "csv_running_count_sink")
    stream = stream_table(spark, folder, "text_lines")
    claim_folder(tokens(stream).select("word", F.lit(0).cast("long").alias("running_count")), f"{base}/out")
    out = running_token_counts(stream, ["word", "running_count"], base, file_format="csv", options=CSV_OPTIONS)
    return spark.read.schema("word string, running_count long").options(**CSV_OPTIONS).csv(out).select("word", "running_count")


def parse_order_lines(lines: DataFrame, mode: str = "quarantine") -> tuple[DataFrame, DataFrame | None]:
    """Comma-separated ``time_ms,uid,pid,money`` lines to typed columns; bad lines quarantined or fatal."""
    return parse_delimited(lines, ORDER_FIELDS, "line", ",", mode, keep=("line_id",))


def parse_order_lines_job(lines: DataFrame, out_dir: str, mode: str = "quarantine") -> DataFrame:
    """Parse order lines; good rows go to ``out_dir/orders``, bad ones to ``out_dir/quarantine``."""
    good, bad = parse_order_lines(lines, mode)
    good.write.mode("errorifexists").parquet(f"{out_dir}/orders")
    if bad is not None:
        bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return lines.sparkSession.read.parquet(f"{out_dir}/orders")


def stream_text_lines_job(spark: SparkSession, inbox: str, base: str) -> DataFrame:
    """Read every text file landing in ``inbox`` as a stream of lines with a declared schema.

    Progress is recorded in ``base/checkpoint``: a restart delivers only the
    files not delivered before. Returns the lines delivered so far.
    """
    lines = stream_folder(spark, inbox, "value string", "text", max_files_per_trigger=1)
    runner.run_append(lines, f"{base}/lines", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/lines")


TEXT_FILE_SINK_SQL = "SELECT coalesce(line, 'null') AS value FROM text_lines"

CSV_RUNNING_COUNT_SQL = f"SELECT word, running_count FROM ({RUNNING_WORD_COUNT_SQL})"
