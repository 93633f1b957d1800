"""Jobs that write: sort-request outputs, the records table and generated files."""

import glob
import os

from pyspark.sql import functions as F

from lineorder.plans import jobs, records


def test_sort_outputs_are_verified(spark, small, tmp_path):
    store = str(tmp_path / "store")
    winners = jobs.write_sort_outputs(spark, small, store).collect()
    checks = jobs.verify_outputs(spark, small, store).collect()
    assert checks
    for c in checks:
        assert (c.records_out, c.bad_out, c.inversions, c.same_records) == (c.records_in, 0, 0, True)
    published = jobs.read_written_lines(spark, os.path.join(store, jobs.PATH_OUTPUTS), "output_path STRING")
    counts = {r.output_path: r["count"] for r in published.groupBy("output_path").count().collect()}
    assert counts == {w.output_path: w.records for w in winners if w.records}


def test_records_table_load_is_idempotent(spark, small, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    expected = sorted(tuple(r) for r in records.ingest_line_files(spark, small).collect())
    for _ in range(2):
        jobs.load_line_files(spark, small, warehouse)
    table = jobs.read_loaded_records(spark, warehouse)
    got = sorted(tuple(r) for r in table.select("file_id", "line_no", "path", "role", "number", "text").collect())
    assert got == expected
    first = expected[0][0]
    jobs.load_line_files(spark, small, warehouse, file_ids=[first])
    again = jobs.read_loaded_records(spark, warehouse)
    assert again.count() == len(expected)
    assert again.where(F.col("file_id") == first).count() == sum(1 for r in expected if r[0] == first)


def test_generated_files_match_report(spark, small, tmp_path):
    store = str(tmp_path / "store")
    report = {r.request_id: r for r in jobs.write_generated_files(spark, small, store).collect()}
    folders = glob.glob(os.path.join(store, jobs.GENERATED, "data", "version=*", "output_path=*"))
    assert folders
    total = sum(os.path.getsize(p) for f in folders for p in glob.glob(os.path.join(f, "part-*")))
    assert total <= sum(r.bytes for r in report.values())


def unsorted_bad_lines(spark, folder):
    unsorted = spark.read.parquet(f"{folder}/line_files.parquet").where("role = 'unsorted'")
    report = records.quarantine_report(spark, folder).where(F.col("outcome").isin("bad_eol", "no_separator", "number_too_long", "bad_number"))
    return report.join(unsorted, "file_id", "left_semi").collect()


def test_export_and_byte_shards(spark, small, tmp_path):
    from lineorder.plans import sorting

    records_sorted = sorting.export_sorted_lines(spark, small).orderBy("pos").collect()
    expected = b"".join(r.line.encode("ascii") + b"\r\n" for r in records_sorted)
    out = str(tmp_path / "export")
    jobs.export_sorted(spark, small, out, quarantine=str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad")).groupBy("file_id", "outcome").count()
    assert {tuple(r) for r in bad.collect()} == {(r.file_id, r.outcome, r.segments) for r in unsorted_bad_lines(spark, small)}
    got = b"".join(open(p, "rb").read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert got == expected
    shards = str(tmp_path / "shards")
    report = jobs.write_byte_shards(spark, small, shards, shard_bytes=2048).orderBy("shard").collect()
    folders = sorted(glob.glob(os.path.join(shards, "shard=*")))
    assert len(folders) == len(report) > 10
    joined = b""
    for r, folder in zip(report, folders):
        files = glob.glob(os.path.join(folder, "part-*"))
        assert len(files) == 1
        data = open(files[0], "rb").read()
        assert len(data) == r.bytes
        joined += data
    assert joined == expected


def _folder_records(spark, root, keys):
    return jobs.read_written_lines(spark, root, keys).where("outcome = 'record'")


def _parts_by_hand(folder):
    """Per part file, read with plain Python: lines, bytes, bad lines and the (number, text) records."""
    out = {}
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        data = open(path, "rb").read()
        lines = data.split(b"\r\n")[:-1]
        recs = []
        for line in lines:
            number, sep, text = line.partition(b". ")
            if sep and number.lstrip(b"-").isdigit():
                recs.append((int(number), text.decode("latin-1")))
        out[os.path.basename(path)] = (len(lines), len(data), len(lines) - len(recs), recs)
    return out


def test_parts_manifest_matches_the_files(spark, small, tmp_path):
    dst = str(tmp_path / "export")
    jobs.export_sorted(spark, small, dst)
    want = _parts_by_hand(dst)
    got = {os.path.basename(r.file_path): r for r in jobs.parts_manifest(spark, dst).collect()}
    assert set(got) == set(want)
    for name, (lines, size, bad, recs) in want.items():
        r = got[name]
        assert (r.lines, r.bytes, r.bad_lines) == (lines, size, bad)
        assert (r.first_number, r.first_text) == recs[0] and (r.last_number, r.last_text) == recs[-1]
        assert r.ordered and r.inversions == 0
    assert sum(r.lines for r in got.values()) == records.parse_lines(spark, small).where(
        "outcome = 'record'").join(spark.read.parquet(os.path.join(small, "line_files.parquet"))
                                   .where("role = 'unsorted'"), "file_id", "left_semi") \
        .dropDuplicates(["file_id", "line_no"]).count()


def test_parts_manifest_flags_disorder(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    # Made-up parts: the second starts before the first ends, the third holds a line without a separator.
    (folder / "part-00000-a.txt").write_bytes(b"1. b\r\n2. c\r\n")
    (folder / "part-00001-a.txt").write_bytes(b"3. a\r\n4. d\r\n")
    (folder / "part-00002-a.txt").write_bytes(b"5. e\r\nno separator\r\n")
    (folder / "part-00003-a.txt").write_bytes(b"7. f\r\n6. f\r\n")
    got = {r.part: r for r in jobs.parts_manifest(spark, str(folder)).collect()}
    assert [got[i].ordered for i in range(4)] == [True, False, False, False]
    assert (got[1].first_number, got[1].first_text, got[1].last_text) == (3, "a", "d")
    assert got[2].bad_lines == 1 and got[2].lines == 2 and got[2].bytes == 20
    assert got[3].inversions == 1 and got[3].ties == 0
