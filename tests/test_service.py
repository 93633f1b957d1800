"""Requests see what had landed when they were submitted, in whatever steps they are served. All rows are made up."""

import datetime
import glob

from lineorder.streaming import service


def at(day):
    return datetime.datetime(2026, 3, day, tzinfo=datetime.timezone.utc)


ROWS = {
    "requests": [(1, "/a", "/o", at(2)), (1, "/a", "/o", at(2)), (2, "/a", "/o", at(4)), (3, "/a", "/o", at(6)), (4, "/b", "/o", at(2)), (5, "/b", "/p", at(4)), (6, None, "/o", at(1)), (7, " ", "/o", at(1))],
    "files": [(1, "/a", at(1)), (2, "/b", at(3))],
    "segments": [(1, 1, b"2. b\r\n", at(1)), (1, 2, b"10. a\r\n", at(3)), (1, 1, b"2. b\r\n", at(5)), (1, 3, b"bad\r\n", at(5))],
}
EXPECTED = [
    (1, "ok", 0, 1, 6), (2, "ok", 0, 2, 13), (3, "bad_line", -1, None, None), (4, "no_input", -1, None, None), (5, "ok", 0, 0, 0),
    (6, "missing_argument", -2, None, None), (7, "empty_path", -1, None, None),
]


def test_answers_do_not_depend_on_steps(spark, tmp_path):
    for steps in ([None], [at(2), at(2), at(5), None]):
        root = tmp_path / str(len(steps))
        for name, rows in ROWS.items():
            spark.createDataFrame(rows, service.ARRIVALS[name]).coalesce(2).write.parquet(f"{root}/in/{name}")
        streams = {name: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/{name}") for name, schema in service.ARRIVALS.items()}
        store = f"{root}/store"
        for query in service.start_arrivals(streams, store, f"{root}/checkpoints"):
            query.awaitTermination()
        for until in steps:
            service.answer_requests(spark, store, until)
        assert sorted(map(tuple, service.answers(spark, store).collect())) == EXPECTED
        written = {n: b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{store}/outputs/data/*/request_id={n}/part-*"))) for n in (1, 2, 3)}
        assert written == {1: b"2. b\r\n", 2: b"10. a\r\n2. b\r\n", 3: b""}
