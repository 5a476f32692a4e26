import datetime as dt
import os

from pyspark.sql import functions as F

from kiln.operators import cells as cl
from kiln.operators import logs as lg
from kiln.operators import warehouse as wh
from kiln.sources.text import scan_text_offsets
from kiln.streaming import sql as stream_sql
from kiln.streaming import timers
from kiln.streaming.sinks import append_files, finish, foreach_rows
from kiln.streaming.sources import stream_folder, stream_table


def test_text_offsets_count_newlines(spark, scratch):
    with open(f"{scratch}/f.txt", "w", encoding="utf-8") as f:
        f.write("Hello Hadoop\nI am a big data learner\nthis is so amazing\n")
    assert [tuple(r) for r in scan_text_offsets(spark, f"{scratch}/f.txt").collect()] == [
        (0, "Hello Hadoop"), (13, "I am a big data learner"), (37, "this is so amazing")]


def test_quiet_alerts_with_timers(spark, scratch):
    """Timers fire once a later batch has moved the watermark past them; gaps over 30 minutes alert at once."""
    t0 = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)
    batches = [[(1, 0), (1, 10), (1, 40), (1, 71), (2, 5), (2, 35)], [(1, 200), (2, 300)], [(3, 420)]]
    schema = "user_id long, event_time timestamp"
    for i, batch in enumerate(batches):
        rows = [(u, t0 + dt.timedelta(minutes=m)) for u, m in batch]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        for f in os.listdir(f"{scratch}/in/{i}"):
            os.utime(f"{scratch}/in/{i}/{f}", (1_700_000_000 + i, 1_700_000_000 + i))
    src = stream_folder(spark, f"{scratch}/in/*", spark.createDataFrame([], schema).schema, max_files_per_trigger=1)
    finish(append_files(timers.quiet_alerts(src), f"{scratch}/out", f"{scratch}/ckpt"))
    got = sorted((r.user_id, r.last_event.strftime("%H:%M"), r.alert_time.strftime("%H:%M"), r.events)
                 for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, "12:40", "13:10", 3), (1, "13:11", "13:41", 1), (1, "15:20", "15:50", 1), (2, "12:35", "13:05", 2),
                   (2, "17:00", "17:30", 1)]


def test_same_sql_on_stream_and_table(spark, small, scratch):
    events = lg.valid_events(stream_table(spark, small, "log_records").select("log_partition", "log_offset", "arrival", "value"))
    on_stream = stream_sql.daily_actions_over_stream(spark, events, f"{scratch}/run", "ev_stream")
    table = lg.valid_events(spark.read.parquet(f"{small}/log_records.parquet"))
    on_table = stream_sql.daily_actions_over_table(spark, table, "ev_table")
    assert on_stream.exceptAll(on_table).count() == 0 and on_table.exceptAll(on_stream).count() == 0


class RecordingWriter:
    """A caller's writer: one file per partition and epoch, skipped if it already exists."""

    def __init__(self, folder):
        self.folder = folder

    def open(self, partition_id, epoch_id):
        import os

        self.path = f"{self.folder}/{epoch_id}-{partition_id}.txt"
        if os.path.exists(self.path):
            return False
        self.lines = []
        return True

    def process(self, row):
        self.lines.append(row.line)

    def close(self, error):
        if error is None and hasattr(self, "lines"):
            with open(self.path, "w", encoding="utf-8") as f:
                f.write("".join(line + "\n" for line in self.lines))


def test_foreach_writer_sees_every_row(spark, scratch):
    import glob
    import os

    os.makedirs(f"{scratch}/written")
    spark.createDataFrame([(str(i),) for i in range(50)], "line string").write.parquet(f"{scratch}/in/0")
    src = stream_folder(spark, f"{scratch}/in/*", spark.createDataFrame([], "line string").schema)
    finish(foreach_rows(src, RecordingWriter(f"{scratch}/written"), f"{scratch}/ckpt"))
    lines = [x for f in glob.glob(f"{scratch}/written/*.txt") for x in open(f, encoding="utf-8").read().split()]
    assert sorted(lines, key=int) == [str(i) for i in range(50)]


def test_load_files_and_wide_puts(spark, scratch):
    with open(f"{scratch}/students.txt", "w", encoding="utf-8") as f:
        f.write("1,小明,男\n2,小红,女\n3,小李,男\n4,小何,女\n")
    wh.create_database(spark, "kiln_load_test", f"{scratch}/db")
    spark.sql("CREATE TABLE kiln_load_test.students (id INT, name STRING, sex STRING) USING parquet")
    wh.load_files(spark, "kiln_load_test.students", f"{scratch}/students.txt")
    rows = spark.table("kiln_load_test.students").select("name", "id").orderBy("id").collect()
    assert [tuple(r) for r in rows][0] == ("小明", 1) and len(rows) == 4
    wide = spark.table("kiln_load_test.students").withColumns({"seq": F.col("id").cast("long"), "ts": F.current_timestamp()})
    puts = cl.wide_to_puts(wide, "id", ["name", "sex"], ["StudentInfo", "StudentInfo"], ["name", "sex"], "seq", "ts")
    assert puts.count() == 8
    try:
        cl.wide_to_puts(wide, "id", ["name"], ["StudentInfo", "x"], ["name"], "seq", "ts")
        raise AssertionError("unequal mapping accepted")
    except ValueError:
        pass
    spark.sql("DROP DATABASE kiln_load_test CASCADE")
