"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for one distinct sequence of first turns. A row for each turn of each conversation would
have to meet its likes at every depth, so conversations are grouped by blocks of several turns first:

* A running 128-bit digest names every prefix. The digests at both ends of a block say which
  conversations go through the same turns there, and these become one.
* Only where siblings diverge, that is where more than one block begins at the same prefix, are the
  blocks opened and their turns matched one by one. All nodes inside any other block have the same members.

What a node needs to know of its subtree is a sum over its members, so no level waits for the one below.
A conversation stands for a node as its smallest member from some depth on, down to its end or not at all.
The bytes before that depth are those that it shares with others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineorder.plans.sizing import durable

BLOCK_TURNS = 4
#: Conversation ids are joined in slices of so many before they are hashed.
SLICE = 1024
KEY, PARENT = ["k1", "k2"], ["p1", "p2"]
TURN = ["depth", *KEY, *PARENT, "bytes", "before"]


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Rows (conv_id, turns, ended) for each block of each conversation; the last one has ended."""
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    hashed = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"), turns["turn"].alias("turn"), role.alias("role"), F.octet_length(text).cast("long").alias("bytes"),
        *(F.xxhash64(F.lit(salt), role, text).alias(name) for salt, name in enumerate("ab")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "bytes", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = hashed.select("*", F.row_number().over(order).alias("depth"), F.lead("a").over(order).isNull().alias("ended"))
    steps = placed.select("*", *(F.xxhash64(F.lit(salt), "depth", "a", "b").alias(f"s{salt}") for salt in (1, 2)))
    keyed = steps.select("*", *(F.bit_xor(f"s{i}").over(so_far).alias(f"k{i}") for i in (1, 2)), (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"))
    parents = [F.col(f"k{i}").bitwiseXOR(F.col(f"s{i}")).alias(f"p{i}") for i in (1, 2)]
    rows = keyed.select("conv_id", "ended", F.floor((F.col("depth") - 1) / block_turns).alias("block"), F.struct("depth", *KEY, *parents, "bytes", "before").alias("turn"))
    return rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"), F.max("ended").alias("ended")).drop("block")


def _totals() -> list[Column]:
    """Aggregates over members, or over groups of members that have been aggregated in the same way."""
    return [F.min("smallest").alias("smallest"), *(F.sum(c).alias(c) for c in ("n_convs", "n_ends", "shared", "leaf"))]


def _nodes(blocks: DataFrame) -> DataFrame:
    """A row for each node below the root, with totals over its members. ``blocks`` also has shared and leaf."""
    first, last = F.col("turns")[0], F.element_at("turns", -1)
    member = blocks.select("turns", *(first[c].alias(c) for c in PARENT), *(last[c].alias(c) for c in KEY), F.struct("conv_id", "shared").alias("smallest"),
                           F.lit(1).cast("long").alias("n_convs"), F.col("ended").cast("long").alias("n_ends"), "shared", "leaf")
    same = member.groupBy(*PARENT, *KEY).agg(F.first("turns").alias("turns"), *_totals()).drop(*KEY)
    siblings = same.groupBy(*PARENT).agg((F.count("*") > 1).alias("diverge"))
    known = same.join(siblings, PARENT).drop(*PARENT)
    opened = known.select("diverge", "smallest", "n_convs", "n_ends", "shared", "leaf", last["depth"].alias("last"), F.inline("turns"))
    turns = opened.withColumn("n_ends", F.when(F.col("depth") == F.col("last"), F.col("n_ends")).otherwise(0)).drop("last")
    alike = turns.where("not diverge").drop("diverge")
    return alike.unionByName(turns.where("diverge").groupBy(*TURN).agg(*_totals()))


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids (k1, k2, conv_id) of each key, joined by commas.

    Ids are joined in slices, and a key's slices are read as a stream: no group is ever held whole.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    slices = ends.groupBy(*KEY, F.floor(F.col("conv_id") / SLICE).alias("slice")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids")), strict=True):
                if key == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(text.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in done], schema=schema)
        if current:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*current, state.hexdigest()), strict=True))], schema=schema)

    return slices.repartition(*KEY).sortWithinPartitions(*KEY, "slice").mapInArrow(run, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest conversation that begins so), depth, parent_conv_id, n_convs, n_children,
    n_leaves, saved_tokens (bytes of text that need not be stored or computed again below this
    node, itself included) and ends_sha256 (of the conversations that end here). The root has depth 0.

    Turns go in the order of ``turn``, null first; equal ones in an order that their content decides, and
    repeated rows are turns of their own. Null roles and texts are empty. Rows without conv_id belong to no
    conversation. ``conversations`` (conv_id) may name some that have no turns. Without any conversation there
    is no node. Other columns are ignored.
    """
    blocks = durable(_blocks(turns, block_turns))
    last = F.element_at("turns", -1)
    whole = blocks.where("ended").select("conv_id", (last["before"] + last["bytes"]).alias("total"), *(last[c].alias(c) for c in KEY))
    if conversations is not None:
        named = conversations.select(conversations["conv_id"].cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = named.join(whole, "conv_id", "left_anti")
        whole = whole.union(silent.select("conv_id", *(F.lit(0).cast("long") for _ in range(3))))

    zero = F.lit(0).cast("long")
    alone = _nodes(blocks.select("*", zero.alias("shared"), zero.alias("leaf")))
    stands = alone.groupBy(F.col("smallest.conv_id").alias("conv_id")).agg(F.min("before").alias("own_from"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf"))
    members = durable(whole.join(stands, "conv_id", "left").select("conv_id", *KEY, F.coalesce("own_from", "total").alias("shared"), F.coalesce("leaf", zero).alias("leaf")))

    below = _nodes(blocks.join(members.drop(*KEY), "conv_id"))
    root = members.agg(F.min(F.struct("conv_id", "shared")).alias("smallest"), F.count("*").alias("n_convs"), F.sum("shared").alias("shared"), F.greatest(F.sum("leaf"), F.lit(1)).alias("leaf")).where("n_convs > 0")
    top = root.select(F.lit(0).alias("depth"), *(zero.alias(c) for c in KEY), *(F.lit(None).cast("long").alias(c) for c in PARENT), zero.alias("before"), "smallest", "n_convs", "shared", "leaf")
    nodes = durable(below.select(top.columns).union(top))

    children = nodes.where("depth > 0").select(*(F.col(p).alias(k) for p, k in zip(PARENT, KEY, strict=True)), F.lit(1).alias("child"), F.lit(None).cast("string").alias("ends"))
    ends = _end_digests(members.select(*KEY, "conv_id")).select(*KEY, F.lit(0).alias("child"), F.col("ends_sha256").alias("ends"))
    facts = children.union(ends).groupBy(*KEY).agg(F.sum("child").alias("n_children"), F.max("ends").alias("ends"))
    parents = nodes.select(*(F.col(k).alias(p) for k, p in zip(KEY, PARENT, strict=True)), F.col("smallest.conv_id").alias("parent_conv_id"))
    saved = F.col("shared") - F.col("smallest.shared") - (F.col("n_convs") - 1) * F.col("before")
    return nodes.join(facts, KEY, "left").join(parents, PARENT, "left").select(
        F.col("smallest.conv_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaf").alias("n_leaves"), saved.alias("saved_tokens"), F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
