"""Positions in sort order: a permutation equal to a brute-force sort, whatever the partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from lineorder.operators.positions import with_positions

# Short texts over a small alphabet give many ties and a prefix relation.
texts = st.text(alphabet="aAb ", max_size=3)
records = st.lists(st.tuples(st.integers(-5, 5), texts), min_size=0, max_size=40)


def _expected(rows, within=False):
    keyed = sorted(rows, key=lambda r: ((r[2] if within else 0), r[1].encode(), r[0]))
    out, counters = [], {}
    for number, text, group in keyed:
        g = group if within else 0
        counters[g] = counters.get(g, 0) + 1
        out.append((g, counters[g], number, text))
    return sorted(out)


@settings(max_examples=15, deadline=None)
@given(records, st.sampled_from([1, 3, 7]))
def test_global_positions(spark, rows, partitions):
    data = [(n, t, i % 3, i) for i, (n, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "number BIGINT, text STRING, grp BIGINT, id BIGINT")
    got = with_positions(df, ["text", "number"], tie_break=["id"], partitions=partitions).collect()
    assert sorted((0, r.pos, r.number, r.text) for r in got) == _expected([(n, t, g) for n, t, g, _ in data])


@settings(max_examples=15, deadline=None)
@given(records, st.sampled_from([1, 4]))
def test_grouped_positions_and_offsets(spark, rows, partitions):
    data = [(n, t, i % 3, i) for i, (n, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "number BIGINT, text STRING, grp BIGINT, id BIGINT") \
        .selectExpr("*", "length(text) + 1 AS w")
    got = with_positions(df, ["text", "number"], within=["grp"], tie_break=["id"], partitions=partitions,
                         group_bound=3, total_col="n", running={"start": "w"}).collect()
    assert sorted((r.grp, r.pos, r.number, r.text) for r in got) == _expected(
        [(n, t, g) for n, t, g, _ in data], within=True)
    by_group = {}
    for r in sorted(got, key=lambda r: (r.grp, r.pos)):
        acc = by_group.setdefault(r.grp, [0])
        assert r.start == acc[0]
        acc[0] += len(r.text) + 1
        assert r.n == sum(1 for x in data if x[2] == r.grp)


def test_hot_key_is_split_and_copies_removed(spark):
    # A third of the rows share one record; copies of (file_id, line_no) count once.
    rows = [(7, "hot", 1, i) for i in range(300)] + [(i, f"t{i:03d}", 2, i) for i in range(600)]
    rows += rows[:50]
    df = spark.createDataFrame(rows, "number BIGINT, text STRING, file_id BIGINT, line_no BIGINT")
    out = with_positions(df, ["text", "number"], distinct_on=["file_id", "line_no"], partitions=6)
    got = out.collect()
    assert sorted(r.pos for r in got) == list(range(1, 901))
    per_partition = out.rdd.glom().map(len).collect()
    assert max(per_partition) < 900
