"""Text and CSV outputs that never overwrite.

* :func:`write_text_lines` writes one line per record into a folder that
  must not exist yet; if it exists the write fails and changes nothing.
* :func:`csv_stream` appends every micro-batch as CSV files through Spark's
  file sink, so rows are visible after each processed batch and a replayed
  batch is not written twice. The target folder is claimed with a write that
  fails when the folder already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Nulls get their own marker so that an empty string survives a round trip.
    "nullValue": "\\N",
}


def write_text_lines(df: DataFrame, column: str, path: str, null_text: str = "null") -> None:
    """One text line per row of ``column`` (nulls as ``null_text``) into a new folder."""
    df.select(F.coalesce(F.col(column), F.lit(null_text)).alias("value")).write.mode("errorifexists").text(path)


def claim_folder(df: DataFrame, path: str) -> None:
    """Create ``path`` as an empty CSV output, failing if it already exists."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def csv_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream as CSV files into a new folder, visible after each micro-batch."""
    claim_folder(stream, path)
    writer = stream.writeStream.format("csv").options(**CSV_OPTIONS).option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
