"""Word jobs over lines of text: counts, folds, changelogs, splits and filters.

Lines come from the ``text_lines`` table (``line_id``, ``arrived_at``,
``channel``, ``line``). Unless a job says otherwise, a line is cut at every
single space with the JVM ``String.split`` rule (leading and inner empty
pieces kept, trailing ones dropped, an empty line is one empty token, a null
line has none), words are case-sensitive, and the order of tokens is
``(line_id, pos)``.

Each job is a function of ``(spark, folder)`` returning a DataFrame; the
``*_SQL`` constants state the same results in DuckDB SQL over the tables and
are what the tests compare the jobs with.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from rivulet.functions.text import SPACE, WHITESPACE, explode_lower_words, explode_tokens, split_keep_inner
from rivulet.operators.changelog import retract_changelog, upsert_changelog
from rivulet.operators.ordered import bucket_width, global_rank, row_number, share_sources
from rivulet.operators.routing import POISON_NULL_PREFIX, fail_on, poison_reason
from rivulet.operators.time_windows import slide
from rivulet.session import work_dir
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming import runner
from rivulet.streaming.stateful import running_count_by_batch

TOKEN_ORDER = ["line_id", "pos"]
#: Text that one task repeats for its tokens, in bytes. Parquet writes a repeated value once while a file's values fit its dictionary of 1 MB.
REPEATED_TEXT = 1 << 19
#: Words that one task cuts from its lines, on average; they wait in memory to be shuffled.
TASK_WORDS = 1 << 19


def tokens(lines: DataFrame, pattern: str = SPACE, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """(line_id, pos, word) for every token of every line."""
    return explode_tokens(lines, "line", pattern, keep=keep)


def word_count(words: DataFrame) -> DataFrame:
    """Final count per word (partial counts are combined before the shuffle)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def piece_count() -> Column:
    """How many pieces the separators of a line make; trailing empty ones count too."""
    return F.length("line") - F.length(F.replace("line", F.lit(SPACE), F.lit(""))) + 1


def numbered_tokens(lines: DataFrame) -> DataFrame:
    """Tokens with ``k``, the occurrence number of their word in token order.

    Buckets are cut on line_id, so they are sized on the lines themselves
    (one cheap pass) instead of on the tokenized lines; separators tell how
    many tokens there are to share among tasks. Lines are shared out before
    they are cut, as they are much smaller than their tokens.
    """
    width = bucket_width(lines, "line_id", expands=piece_count())
    shared = share_sources(lines.select("line_id", "line"), "line_id", width)
    return row_number(tokens(shared), TOKEN_ORDER, keys=["word"], name="k", width=width)


def running_token_counts(lines: DataFrame, out_cols: list[str], base: str, **output) -> str:
    """Write the running count of every token of a stream of lines; returns the folder (see :func:`running_count_by_batch`)."""
    lines = lines.select("line_id", "line")
    return running_count_by_batch(lines, ["word"], TOKEN_ORDER, out_cols, base, expand=tokens, expands=piece_count(), **output)


# ---------------------------------------------------------------- batch jobs


def word_count_text_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the words of text files and write them to a new folder.

    Lines are read with a declared one-column schema; the output folder must
    not exist yet (the write fails otherwise and changes nothing).
    """
    lines = spark.read.schema("line string").text(input_path)
    counts = word_count(tokens(lines, keep=()))
    counts.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def word_count_having_sorted(spark: SparkSession, folder: str, min_count: int = 2) -> DataFrame:
    """SQL over a named view of (word, counts=1): sum per word, keep sums >= min_count, sort."""
    view = tokens(read_table(spark, folder, "text_lines")).select("word", F.lit(1).cast("long").alias("counts"))
    view.createOrReplaceTempView("t_word_counts")
    return spark.sql(
        f"""
        SELECT word, SUM(counts) AS counts
        FROM t_word_counts
        GROUP BY word
        HAVING SUM(counts) >= {int(min_count)}
        ORDER BY counts DESC, word ASC
        """
    )


def word_count_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with its count, ranked by count descending, then word."""
    counts = word_count(tokens(read_table(spark, folder, "text_lines")))
    ranked = global_rank(counts, [F.col("count").desc(), F.col("word").asc()], name="rank")
    return ranked.select("rank", "word", "count")


def filter_h_words(spark: SparkSession, folder: str, prefix: str = "h") -> DataFrame:
    """Tokens that start with ``prefix`` (case-sensitive)."""
    words = tokens(read_table(spark, folder, "text_lines"))
    return words.filter(F.startswith(F.col("word"), F.lit(prefix))).select("line_id", "pos", "word")


def string_split_tokens(spark: SparkSession, folder: str, pattern: str = SPACE) -> DataFrame:
    """Each line split at a regular expression, trailing empty pieces dropped."""
    lines = read_table(spark, folder, "text_lines")
    return lines.select("line_id", split_keep_inner("line", pattern).alias("tokens"))


class SplitWords:
    """Table function ``split_words(line, separator)`` -> rows (pos, word).

    The separator is literal. Pieces follow the JVM ``String.split`` rule:
    trailing empty pieces are dropped, an empty line gives one empty word and
    a null line gives no row, so an inner lateral join drops it.
    """

    def eval(self, line, separator=" "):
        if line is None:
            return
        if line == "":
            yield 0, ""
            return
        parts = line.split(separator) if separator else list(line)
        while parts and parts[-1] == "":
            parts.pop()
        for pos, word in enumerate(parts):
            yield pos, word


def register_split_words(spark: SparkSession, name: str = "split_words") -> None:
    """Register :class:`SplitWords` for SQL under ``name``.

    A lateral call of a table function runs as a generator next to each row.
    The words of many lines travel together; Arrow would send a batch of its
    own for every line, which costs far more than splitting it. A SQL body with
    ``posexplode`` would keep all rows of a line in memory at once, each with a
    copy of the line, so long lines would need the square of their length.
    """
    spark.udtf.register(name, udtf(SplitWords, returnType="pos: int, word: string", useArrow=False))


def lateral_split_words(spark: SparkSession, folder: str, separator: str = SPACE) -> DataFrame:
    """Inner lateral join of every line with its tokens through a SQL table function.

    Each row repeats its whole line. Lines are shared among so many tasks that a columnar
    file of a task's rows holds each line once.
    """
    register_split_words(spark)
    lines = read_table(spark, folder, "text_lines").select("line_id", "line")
    size = lines.agg(F.sum(F.octet_length("line"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / REPEATED_TEXT))
    lines.repartition(tasks, "line_id").createOrReplaceTempView("t_lines")
    return spark.sql(
        "SELECT t.line_id, t.line, s.pos, s.word FROM t_lines AS t, LATERAL split_words(t.line, :sep) AS s",
        args={"sep": separator},
    )


def fold_seeded_word_count(spark: SparkSession, folder: str, seed: int = 1000) -> DataFrame:
    """Rolling count per word starting from ``seed``, one row per token."""
    numbered = numbered_tokens(read_table(spark, folder, "text_lines"))
    return numbered.select("line_id", "pos", "word", (F.lit(seed) + F.col("k")).cast("long").alias("folded"))


def fold_concat_words(spark: SparkSession, folder: str, seed: str = "start", joiner: str = "_") -> DataFrame:
    """Final fold of each word's occurrences into ``seed_w_w_...``.

    The fold appends the same piece once per occurrence, so the final value
    is the seed plus the piece repeated count times; no list of occurrences
    is ever built.
    """
    counts = word_count(tokens(read_table(spark, folder, "text_lines")))
    piece = F.concat(F.lit(joiner), F.col("word"))
    return counts.select("word", F.concat(F.lit(seed), F.repeat(piece, F.col("count").cast("int"))).alias("folded"))


def fold_word_label(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling label ``word-count`` per word; the count is kept as a number."""
    numbered = numbered_tokens(read_table(spark, folder, "text_lines"))
    return numbered.select("line_id", "pos", F.concat_ws("-", "word", F.col("k").cast("string")).alias("label"))


def retract_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Retract changelog of the grouped word count in token order."""
    return retract_changelog(numbered_tokens(read_table(spark, folder, "text_lines")), ["word"])


def upsert_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Additions of the word-count changelog: one (word, version, count) per token."""
    return upsert_changelog(numbered_tokens(read_table(spark, folder, "text_lines")), ["word"])


def validate_poison_lines(spark: SparkSession, folder: str, mode: str = "quarantine") -> DataFrame:
    """Bad lines (null, ``null`` prefix, equal to ``error``) with their reason.

    In strict mode any bad line fails the job before it returns. In quarantine mode good and bad
    lines are written to tables of their own, and the bad ones are returned.
    """
    _, quarantine = validate_lines_job(read_table(spark, folder, "text_lines"), work_dir(spark, "checked-lines"), mode)
    return quarantine.select("line_id", "line", "reason")


def validate_lines_job(lines: DataFrame, out_dir: str, mode: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Write good lines to ``out_dir/output=main`` and bad ones to ``out_dir/output=quarantine`` in one pass; return both.

    Either may be empty. In strict mode a bad line fails the write with the rule that it breaks.
    """
    reason = poison_reason("line")
    if mode == "strict":
        lines = lines.filter(fail_on(reason, "poison line"))
    elif mode != "quarantine":
        raise ValueError("mode must be 'strict' or 'quarantine'")
    tagged = lines.withColumn("reason", reason).withColumn("output", F.when(F.col("reason").isNull(), "main").otherwise("quarantine"))
    tagged.write.mode("errorifexists").partitionBy("output").parquet(out_dir)
    written = lines.sparkSession.read.schema(tagged.schema).parquet(out_dir)
    return written.where("output = 'main'").drop("reason", "output"), written.where("output = 'quarantine'").drop("output")


# --------------------------------------------------------------- stream jobs


def socket_window_word_count(spark: SparkSession, folder: str, size_s: int = 15, slide_s: int = 1) -> DataFrame:
    """Word counts over 15 s windows sliding every second, on the socket channel's arrival time.

    The socket lines are read as a stream; counts are first taken per word
    and one-second pane and then spread over the windows that hold the pane.
    Lines are shared among tasks before they are cut, as a file may hold more than a task should keep.
    """
    base = work_dir(spark, "socket_window_word_count")
    stream = stream_table(spark, folder, "text_lines").filter(F.col("channel") == "socket").select("arrived_at", "line")
    lines = spark.read.schema(stream.schema).parquet(runner.run_append(stream, f"{base}/lines", f"{base}/checkpoint"))
    count = lines.agg(F.sum(F.regexp_count("line", F.lit(WHITESPACE)) + 1)).first()[0] or 0
    shared = lines.repartition(math.ceil(count / TASK_WORDS) or 1, "arrived_at", "line")
    words = shared.select("arrived_at", F.explode(split_keep_inner("line", WHITESPACE)).alias("word"))
    counted = slide(words, "arrived_at", size_s, slide_s, {"count": ("count", None)}, ["word"], rows=count)
    return counted.select("word", "window_start", "window_end", F.col("count").cast("long").alias("count"))


def lowercase_word_count(spark: SparkSession, folder: str, channel: str = "kafka:lines-in") -> DataFrame:
    """Final running count per lower-cased word of one channel's lines, read as a stream.

    The stream starts from the earliest data and commits its progress every
    second, so a restarted query resumes where it stopped.
    """
    base = work_dir(spark, "lowercase_word_count")
    stream = stream_table(spark, folder, "text_lines").filter(F.col("channel") == channel)
    counts = explode_lower_words(stream).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    runner.run_changes(counts, f"{base}/changes", f"{base}/checkpoint", processing_time="1 second")
    return runner.latest_per_key(spark, f"{base}/changes", ["word"])


def continuous_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous SQL ``SELECT word, COUNT(1) ... GROUP BY word`` over a stream; its final table."""
    base = work_dir(spark, "continuous_word_count")
    stream = stream_table(spark, folder, "text_lines")
    tokens(stream).select("word").createOrReplaceTempView("t_stream_words")
    counts = spark.sql("SELECT word, COUNT(1) AS count FROM t_stream_words GROUP BY word")
    runner.run_changes(counts, f"{base}/changes", f"{base}/checkpoint")
    return runner.latest_per_key(spark, f"{base}/changes", ["word"])


def streaming_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of lines to one running count per token, emitted as each token is counted."""
    base = work_dir(spark, "streaming_running_word_count")
    out = running_token_counts(stream_table(spark, folder, "text_lines"), ["line_id", "pos", "word", "running_count"], base)
    return spark.read.parquet(out).select("line_id", "pos", "word", "running_count")


def resumable_word_count_job(stream_lines: DataFrame, base: str, processing_time: str | None = None) -> None:
    """Restartable word count: progress, state and output live under ``base``.

    Poison lines (null, or starting with ``null``) are written with their
    line_id to ``base/quarantine`` and not counted; counts of every
    micro-batch go to ``base/changes`` keyed by batch id, so a replayed batch
    overwrites its own rows. Restarting with the same ``base`` resumes from
    the last committed batch.
    """
    reason = F.when(F.col("line").isNull(), "null_value").when(F.startswith(F.col("line"), F.lit(POISON_NULL_PREFIX)), "null_prefix")
    tagged = stream_lines.withColumn("reason", reason)
    counts = tokens(tagged.filter(F.col("reason").isNull())).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    poison = tagged.filter(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    runner.run_append(poison, f"{base}/quarantine", f"{base}/checkpoint-quarantine", processing_time=processing_time)
    runner.run_changes(counts, f"{base}/changes", f"{base}/checkpoint-counts", processing_time=processing_time)


def resumable_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final word counts of the restartable job (see :func:`resumable_word_count_job`)."""
    base = work_dir(spark, "resumable_word_count")
    resumable_word_count_job(stream_table(spark, folder, "text_lines"), base)
    return runner.latest_per_key(spark, f"{base}/changes", ["word"])


# ------------------------------------------------------- SQL of the results


def _duck_split(col: str, sep: str = "' '") -> str:
    parts = f"string_split({col}, {sep})"
    keep = (
        f"list_slice({parts}, 1, len({parts}) - coalesce(list_position(list_reverse("
        f"list_transform({parts}, lambda x: x <> '')), true), len({parts}) + 1) + 1)"
    )
    return f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] ELSE {keep} END"


TOKENS_SQL = (
    "SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS word "
    f"FROM (SELECT line_id, {_duck_split('line')} AS t FROM text_lines)"
)

WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_HAVING_SORTED_SQL = (
    f"SELECT word, CAST(count(*) AS BIGINT) AS counts FROM ({TOKENS_SQL}) GROUP BY word "
    "HAVING count(*) >= 2 ORDER BY counts DESC, word"
)

WORD_COUNT_RANKED_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS BIGINT) AS rank, word, count "
    f"FROM ({WORD_COUNT_SQL})"
)

H_WORDS_SQL = f"SELECT line_id, pos, word FROM ({TOKENS_SQL}) WHERE starts_with(word, 'h')"

SPLIT_TOKENS_SQL = f"SELECT line_id, {_duck_split('line')} AS tokens FROM text_lines"

LATERAL_SPLIT_SQL = (
    "SELECT l.line_id, l.line, t.pos, t.word FROM text_lines l "
    f"JOIN ({TOKENS_SQL}) t ON l.line_id = t.line_id"
)

_RUNNING_K = "count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING)"

RUNNING_WORD_COUNT_SQL = f"SELECT line_id, pos, word, CAST({_RUNNING_K} AS BIGINT) AS running_count FROM ({TOKENS_SQL})"

SEEDED_FOLD_SQL = f"SELECT line_id, pos, word, CAST(1000 + {_RUNNING_K} AS BIGINT) AS folded FROM ({TOKENS_SQL})"

CONCAT_FOLD_SQL = f"SELECT word, 'start' || repeat('_' || word, CAST(count AS INTEGER)) AS folded FROM ({WORD_COUNT_SQL})"

WORD_LABEL_SQL = f"SELECT line_id, pos, word || '-' || CAST({_RUNNING_K} AS VARCHAR) AS label FROM ({TOKENS_SQL})"

_OCCURRENCES = f"SELECT word, CAST({_RUNNING_K} AS BIGINT) AS k FROM ({TOKENS_SQL})"

RETRACT_WORD_COUNT_SQL = (
    f"SELECT word, 2 * k - 1 AS change_no, true AS is_add, k AS count FROM ({_OCCURRENCES}) "
    f"UNION ALL SELECT word, 2 * k - 2 AS change_no, false AS is_add, k - 1 AS count FROM ({_OCCURRENCES}) WHERE k > 1"
)

UPSERT_WORD_COUNT_SQL = f"SELECT word, k AS version, k AS count FROM ({_OCCURRENCES})"

POISON_LINES_SQL = (
    "SELECT line_id, line, CASE WHEN line IS NULL THEN 'null_value' WHEN starts_with(line, 'null') THEN 'null_prefix' "
    "ELSE 'error_value' END AS reason FROM text_lines "
    "WHERE line IS NULL OR starts_with(line, 'null') OR line = 'error'"
)

_SOCKET_TOKENS = (
    "SELECT arrived_at, unnest(CASE WHEN line = '' THEN [''] ELSE list_slice(p, 1, len(p) - coalesce(list_position("
    "list_reverse(list_transform(p, lambda x: x <> '')), true), len(p) + 1) + 1) END) AS word "
    "FROM (SELECT arrived_at, line, regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]') AS p "
    "FROM text_lines WHERE channel = 'socket' AND line IS NOT NULL)"
)

SOCKET_WINDOW_WORD_COUNT_SQL = (
    "SELECT word, make_timestamptz(ws * 1000000) AS window_start, make_timestamptz((ws + 15) * 1000000) AS window_end, "
    "CAST(count(*) AS BIGINT) AS count FROM ("
    "SELECT word, unnest(generate_series(floor(epoch(arrived_at))::BIGINT - 14, floor(epoch(arrived_at))::BIGINT)) AS ws "
    f"FROM ({_SOCKET_TOKENS})) GROUP BY word, ws"
)

LOWERCASE_WORD_COUNT_SQL = (
    "SELECT word, CAST(count(*) AS BIGINT) AS count FROM ("
    "SELECT unnest(list_filter(regexp_split_to_array(lower(line), '[^A-Za-z0-9_]+'), lambda t: t <> '')) AS word "
    "FROM text_lines WHERE channel = 'kafka:lines-in' AND line IS NOT NULL) GROUP BY word"
)

_RESUMABLE_TOKENS = TOKENS_SQL.replace("FROM text_lines", "FROM text_lines WHERE line IS NOT NULL AND NOT starts_with(line, 'null')")

RESUMABLE_WORD_COUNT_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_RESUMABLE_TOKENS}) GROUP BY word"
