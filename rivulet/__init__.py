"""rivulet: stream and batch analytics on Spark DataFrames.

Every job is a plain ``DataFrame -> DataFrame`` function that composes with
``df.transform``. The same function serves a bounded table and, where Spark
allows it, a stream; ordered work (running aggregates, count windows,
watermarks, changelogs) takes an explicit ``order_by`` because a DataFrame
has no arrival order of its own.
"""

from rivulet.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
