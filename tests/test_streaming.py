"""Streaming results must not depend on when segments arrive, nor on stops. All segments are made up for the test."""

import datetime
import os

from lineorder.streaming import ingest as S


def at(day: int, hour: int) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour, tzinfo=datetime.timezone.utc)


DROPS = [
    [(1, 2, b"7. b\r\n", at(5, 10)), (1, 3, b"no separator\r\n", at(5, 10)), (2, 1, b"1. x\r\n", at(5, 11))],
    # Delivered again six hours later, and the first line of a file days after the rest of it.
    [(1, 2, b"7. b\r\n", at(5, 16)), (1, 3, b"no separator\r\n", at(5, 16)), (1, 1, b"9. a\r\n", at(9, 1))],
    # Landed long before what has been read already.
    [(1, 4, b"3. b\r\n", at(1, 0)), (2, 2, b"2. cut", at(1, 0)), (1, 2, b"7. b\r\n", at(1, 0))],
]


def test_late_repeated_and_restarted_deliveries(spark, tmp_path):
    landing, store, checkpoints = (str(tmp_path / name) for name in ("landing", "store", "checkpoints"))
    for i, drop in enumerate(DROPS):
        spark.createDataFrame(drop, S.SEGMENT_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"drop={i}"))
        for query in S.start_ingest(S.read_landing(spark, landing), store, checkpoints):  # goes on where the last run stopped
            query.awaitTermination()

    assert sorted(map(tuple, S.current_records(spark, store).collect())) == [
        (1, 1, 9, "a"), (1, 2, 7, "b"), (1, 4, 3, "b"), (2, 1, 1, "x")]
    assert [(r.file_id, r.line_no, bytes(r.data)) for r in S.current_quarantine(spark, store).collect()] == [(1, 3, b"no separator\r\n")]

    summary = {r.file_id: r for r in S.file_summary(spark, store).collect()}
    assert tuple(summary[1])[:6] == (1, 4, 3, 1, False, 6 + 6 + 14 + 6)
    assert tuple(summary[2])[:6] == (2, 2, 1, 0, True, 6 + 6)
    assert summary[1].last_landed_at.astimezone(datetime.timezone.utc) == at(9, 1)

    files = spark.createDataFrame([(1,)], "file_id long")
    assert sorted(map(tuple, S.sorted_files(spark, store, files).collect())) == [(1, 1, 9, "a"), (1, 2, 3, "b"), (1, 3, 7, "b")]
