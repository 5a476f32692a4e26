"""Caller-supplied Python functions run as Spark jobs over the tables.

The functions here are small examples of what a caller passes in; the
operators in ``kiln.operators.udfs`` do the distribution.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.logs import valid_events
from kiln.operators.udfs import aggregate_groups, apply_scalar, apply_table, map_reduce
from kiln.plans.reviews import review_clean, word_list_clean
from kiln.runtime import run_dir
from kiln.sources.tables import read_table
from kiln.streaming.sinks import finish, foreach_rows
from kiln.streaming.sources import stream_table

# Words of a dictionary that are broadcast together.
SLICE_WORDS = 20_000

_WORD = re.compile(r"[A-Za-z0-9]+")


def words_with_one(line):
    """A caller's mapper: (word, 1) for each lowercased ASCII word of a line."""
    if line is None:
        return []
    return [(w.lower(), 1) for w in _WORD.findall(line)]


def add(a, b):
    """A caller's reducer: sum."""
    return a + b


def dictionary_hits(text, words):
    """A caller's scalar function reading broadcast data: the dictionary words the text contains, sorted."""
    if text is None:
        return []
    return sorted(w for w in words if w in text)


def caller_map_reduce(spark: SparkSession, data_folder: str) -> DataFrame:
    """Word count written as a caller's Python mapper and reducer, run as a map and reduce job."""
    lines = read_table(spark, data_folder, "corpus_lines").select("line")
    return map_reduce(lines, words_with_one, add, "line").select(F.col("key").alias("word"), F.col("value").alias("count"))


def caller_function_apply(spark: SparkSession, data_folder: str) -> DataFrame:
    """A caller's function with a broadcast dictionary applied to every review comment."""
    reviews = read_table(spark, data_folder, "review_rows").select("ID", "Comment")
    words = word_list_clean(spark, data_folder).select("word").distinct().orderBy("word")
    return with_dictionary_hits(reviews, "Comment", (row.word for row in words.toLocalIterator()))


def with_dictionary_hits(texts: DataFrame, column: str, words: Iterable[str], slice_size: int = SLICE_WORDS) -> DataFrame:
    """Add ``hits``, the words that ``column`` contains.

    ``words`` come in order and may be any number: each broadcast holds a slice of
    them, and the hits of the slices are joined.
    """
    columns, words, hits = texts.columns, iter(words), []
    while some := list(islice(words, slice_size)):
        hits.append(f"_hits{len(hits)}")
        texts = apply_scalar(texts, column, dictionary_hits, "array<string>", hits[-1], broadcast_value=some)
    return texts.select(*columns, (F.concat(*hits) if hits else F.array().cast("array<string>")).alias("hits"))


def longest_run(days) -> list[int]:
    """A caller's aggregate over days in any order, with repeats: distinct days, the longest run of consecutive ones and the first day of the earliest such run."""
    present = sorted(set(days))
    best, start = (0, 0), 0
    for i, day in enumerate(present):
        if i and day != present[i - 1] + 1:
            start = i
        best = max(best, (i - start + 1, -present[start]))
    return [len(present), best[0], -best[1]]


def caller_aggregate(spark: SparkSession, data_folder: str, aggregate: Callable = longest_run) -> DataFrame:
    """A caller's aggregate over the days on which each user was active; here the longest run of days.

    ``aggregate`` takes a user's days as numbers and returns whole numbers: days,
    length of the run and its first day.  It gets a day for every event, so a user's
    days must fit in the memory of a task (8 bytes each).
    """
    events = valid_events(read_table(spark, data_folder, "log_records").select("log_partition", "log_offset", "arrival", "value"))
    days = events.select("user_id", F.unix_date("day").alias("day")).where("day IS NOT NULL")
    runs = aggregate_groups(days, ["user_id"], "day", aggregate, "array<long>", "run")
    run = F.col("run")
    return runs.select(
        "user_id", run[0].alias("active_days"), run[1].alias("longest_run"), F.date_from_unix_date(run[2].cast("int")).alias("run_start")
    )


# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def sentences(row: dict) -> list[tuple[int, str]]:
    """A caller's table function: the numbered sentences of a review."""
    pieces = (piece.strip(WHITE_SPACE) for piece in re.split("[。！？!?\\n]", row["review_text"]))
    return list(enumerate(filter(None, pieces), 1))


def caller_table_function(spark: SparkSession, data_folder: str, expand: Callable = sentences) -> DataFrame:
    """A caller's function that turns one row into several; here a review into its sentences."""
    reviews = review_clean(spark, data_folder).select("review_id", "movie_id", "review_text")
    return apply_table(reviews, expand, "position int, sentence string", keep=("review_id", "movie_id"))


class ParquetRecordWriter:
    """A caller's stream writer that stores the records of each task and batch in a file of its own.

    A batch handed over again replaces its files.  If it is then dealt to fewer tasks,
    files of the first attempt remain, so readers keep one record of each key.
    ``folder`` may be on any file system that pyarrow knows.
    """

    def __init__(self, folder: str, schema: dict[str, str], chunk: int = 10_000):
        self.folder, self.schema, self.chunk = folder, schema, chunk

    def open(self, partition_id: int, epoch_id: int) -> bool:
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        self._kind = pa.schema(list(self.schema.items()))
        files, path = FileSystem.from_uri(self.folder if ":" in self.folder else f"file://{self.folder}")
        files.create_dir(path)
        self._rows: list[dict] = []
        self._file = pq.ParquetWriter(f"{path}/{epoch_id}-{partition_id}.parquet", self._kind, filesystem=files)
        return True

    def process(self, row) -> None:
        self._rows.append(row.asDict())
        if len(self._rows) >= self.chunk:
            self._store()

    def close(self, error) -> None:
        self._store()
        self._file.close()

    def _store(self) -> None:
        import pyarrow as pa

        self._file.write_table(pa.Table.from_pylist(self._rows, self._kind))
        self._rows = []


def caller_stream_writer(spark: SparkSession, data_folder: str, root: str | None = None) -> DataFrame:
    """Every console message handed to a caller's writer as it streams in, read back from what the writer stored."""
    root = root or run_dir(spark, "caller_stream_writer")
    # Instants travel as numbers, which no time zone of a worker can change.
    messages = stream_table(spark, data_folder, "typed_messages").select("msg_offset", F.unix_micros("arrival").alias("arrival"), "value")
    writer = ParquetRecordWriter(f"{root}/written", {"msg_offset": "int64", "arrival": "int64", "value": "string"})
    finish(foreach_rows(messages, writer, f"{root}/checkpoint"))
    written = spark.read.schema("msg_offset long, arrival long, value string").parquet(f"{root}/written")
    once = written.groupBy("msg_offset").agg(F.min(F.struct("arrival", "value")).alias("_message"))
    return once.select("msg_offset", F.timestamp_micros("_message.arrival").alias("arrival"), "_message.value")


def file_inventory(spark: SparkSession, data_folder: str) -> DataFrame:
    """Files of the data folder with size, modification time and 128 MiB block count."""
    from kiln.sources.files import file_inventory as inventory

    return inventory(spark, data_folder)


CALLER_FUNCTION_APPLY_SQL = r"""
WITH lex AS (
  SELECT DISTINCT regexp_replace(line, '^[\s\p{Z}\x0b\x{85}]+|[\s\p{Z}\x0b\x{85}]+$', '', 'g') AS word FROM word_lists
), vocab AS (SELECT list(word ORDER BY word) AS words FROM lex WHERE word <> '')
SELECT ID, Comment,
       CASE WHEN Comment IS NULL THEN []::VARCHAR[]
            ELSE list_sort(list_filter(v.words, lambda w: contains(Comment, w))) END AS hits
FROM review_rows, vocab v
"""
