"""N-gram Jaccard join: groups of documents that share most of their word shingles.

Two documents are linked when the shingles they share are a high enough percentage of all their
shingles. Comparing every pair is out of the question, so three steps leave few to compare:

* Shingles are ordered from rare to frequent. Linked documents must share one within a short prefix
  of that order. A document with enough shingles of its own can't be linked at all and is done.
* Documents of the same shingle set become one.
* Prefixes are indexed. A rare shingle is indexed alone. Frequent ones would bring too many documents
  together, so the prefix is extended and frequent ones are indexed as combinations of two of the same class.

Documents that an index entry connects are then compared exactly. Within a group of near copies most
comparisons are saved by a search that never looks again at a document that it has already linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.llm.components import connected
from lineorder.llm.exchange import Question, answer, ask, carried_schema, deal, distinct, finish, over_all, pack, steps, unpack
from lineorder.llm.textarrays import mix, window_hashes, words_of
from lineorder.plans.sizing import durable

SHINGLE = 5
PERCENT = 80
#: Shingles in more documents than this are indexed as pairs.
FREQUENT = 1000
#: Shingles that are compared in one task, on each side.
CELL_SHINGLES = 4_000_000


def linked(shared: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


def pairs_within_classes(keys: np.ndarray, classes: int) -> np.ndarray:
    """An entry for each pair of keys that fall in the same of ``classes`` classes, in the order of ``keys``."""
    of = (keys >> np.uint64(20)) % np.uint64(classes)
    order = np.argsort(of, kind="stable")
    of, keys = of[order], keys[order]
    found, step = [keys[:0]], 1
    while (same := of[step:] == of[:-step]).any():
        found.append(mix(keys[:-step][same] * np.uint64(3) + keys[step:][same]))
        step += 1
    return np.concatenate(found)


def index_entries(keys: np.ndarray, documents: np.ndarray, percent: int, frequent: int) -> np.ndarray:
    """Index entries of one document's shingles, of which each is in so many ``documents``; none if it can't be linked.

    If the rarest shingle that two linked documents share is rare, both index it alone. If not, they share one more
    frequent shingle than there are classes in a prefix that is longer by as many, so two of them are in one
    class. The number of classes grows with the prefix, so a class holds few and entries stay in proportion
    to the prefix. It depends on the smaller document's size, so a larger one indexes for smaller ones too.
    """
    size = len(keys)
    least = (percent * size + 99) // 100  # a linked document holds as many of these shingles, and has as many itself
    spare = size - least
    if not size or np.count_nonzero(documents == 1) > spare:
        return keys[:0]
    order = np.lexsort((keys, documents))
    keys, documents = keys[order], documents[order]
    prefix = documents[: spare + 1]
    entries = [keys[: spare + 1][(prefix > 1) & (prefix <= frequent)]]
    if prefix[-1] > frequent:
        for band in range(least.bit_length() - 1, size.bit_length()):
            smallest = 1 << band
            classes = min(smallest * (100 - percent) // 100 or 1, (percent * smallest + 99) // 100 - 1)
            often = keys[: spare + classes + 1][documents[: spare + classes + 1] > frequent]
            entries.append(pairs_within_classes(often, classes) if classes else often)
    return np.unique(np.concatenate(entries))


def search_links(keys: list[np.ndarray], percent: int) -> np.ndarray:
    """For each document, the number of a document in the same connected component; the same number for all of them.

    Documents already reached are left out of later comparisons, so a group of near copies takes few.
    """
    size = np.array([len(k) for k in keys])
    order = np.argsort(size, kind="stable")  # by size: linked documents are of similar size
    _, flat = np.unique(np.concatenate([keys[i] for i in order]), return_inverse=True)
    size = size[order]
    start = np.concatenate([[0], np.cumsum(size)])
    mark, root = np.zeros(int(flat.max(initial=0)) + 1, bool), np.full(len(keys), -1)
    left, left_flat, left_start = np.arange(len(keys)), flat, start  # documents not reached yet
    for seed in range(len(keys)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            x = queue.pop()
            if np.count_nonzero(root[left] >= 0) * 4 > len(left):
                keep = root[left] < 0
                left_flat = left_flat[np.repeat(keep, size[left])]
                left = left[keep]
                left_start = np.concatenate([[0], np.cumsum(size[left])])
            n = size[x]
            a = np.searchsorted(size[left], (percent * n + 99) // 100)
            b = np.searchsorted(size[left], 100 * n // percent, side="right")
            if a == b:
                continue
            mark[flat[start[x] : start[x + 1]]] = True
            shared = np.add.reduceat(mark[left_flat[left_start[a] : left_start[b]]], left_start[a:b] - left_start[a], dtype=np.int64)
            mark[flat[start[x] : start[x + 1]]] = False
            new = left[a:b][linked(shared, n, size[left[a:b]], percent) & (root[left[a:b]] < 0)]
            root[new] = seed
            queue.extend(new.tolist())
    out = np.empty(len(keys), np.int64)
    out[order] = order[root]
    return out


def _indexed(docs: DataFrame, doc_id: str, text: str, shingle: int, percent: int, frequent: int) -> DataFrame:
    """A row for each document: doc_id, n_shingles, and for those that may be linked same (a hash of the set), keys and entries."""
    corpus = deal(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")), "text", ("doc_id",))

    def shingles(table: pa.Table):
        words = words_of(table.column("__text").combine_chunks(), lower=True)
        values, counts = words.hashes(), words.counts
        starts = words.window_starts(shingle)
        owner, keys = words.text_of()[starts], window_hashes(values, starts, shingle)
        short = np.flatnonzero((counts > 0) & (counts < shingle))
        whole = [mix(window_hashes(values[words.first[d] : words.first[d + 1]], np.zeros(1, np.int64), int(counts[d])) + np.uint64(counts[d])) for d in short]
        owner, keys = np.concatenate([owner, short]), np.concatenate([keys, *whole]).astype(np.uint64)
        order = np.argsort(keys, kind="stable")
        order = order[np.argsort(owner[order].astype(np.uint32), kind="stable")]
        owner, keys = owner[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        owner, keys = owner[new], keys[new]
        order, first, place = distinct(keys)
        held = np.diff(np.append(first, len(keys)))
        return np.searchsorted(owner, np.arange(len(counts) + 1)), keys, place, Question(keys[order][first], held)

    def index(table: pa.Table, held: np.ndarray) -> pa.Table:
        cuts, keys, place, _ = shingles(table)
        held = held[place]
        same, packed, entries = [], [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            found = index_entries(keys[a:b], held[a:b], percent, frequent)
            entries.append(found.view(np.int64) if len(found) else None)
            same.append(int(np.bitwise_xor.reduce(mix(keys[a:b] + np.uint64(b - a))).view(np.int64)) if len(found) else None)
            packed.append(pack(steps(keys[a:b])) if len(found) else None)
        return pa.table({"doc_id": table.column("doc_id"), "n_shingles": pa.array(np.diff(cuts)), "same": pa.array(same, pa.int64()),
                         "keys": pa.array(packed, pa.binary()), "entries": pa.array(entries, pa.list_(pa.int64()))})

    answers = answer(ask(corpus, lambda table: shingles(table)[-1]), lambda keys, own: over_all(keys, own, np.add).astype(np.uint32))
    return finish(corpus, answers, index, f"{carried_schema(corpus)}, n_shingles long, same long, keys binary, entries array<long>", np.uint32)


def _comparisons(nodes: DataFrame, percent: int) -> DataFrame:
    """Cut each candidate group into cells that fit into a task, and name the pairs of cells to compare.

    Rows (group, cell, pair). A group that fits is a single cell, compared with itself. In a larger one,
    a cell holds documents of similar size, and is compared with those that are near enough in size.
    """
    total = nodes.groupBy("group").agg((F.sum("n_shingles") > CELL_SHINGLES).alias("large"))
    band = F.floor(F.log("n_shingles") / F.lit(-np.log(percent / 100)))
    sized = nodes.join(total, "group").select("node", "group", "n_shingles", F.when(F.col("large"), band).otherwise(0).alias("band"))
    parts = sized.groupBy("group", "band").agg(F.ceil(F.sum("n_shingles") / CELL_SHINGLES).alias("parts"))
    placed = sized.join(parts, ["group", "band"]).select("node", "group", "band", F.pmod(F.xxhash64("node"), F.greatest("parts", F.lit(1))).alias("part"))
    cells = parts.select("group", "band", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)) - 1)).alias("part"))
    other = cells.select(F.col("group").alias("g"), F.col("band").alias("b"), F.col("part").alias("p"))
    near = (F.col("group") == F.col("g")) & (F.col("b") - F.col("band")).between(0, 1) & ((F.col("b") > F.col("band")) | (F.col("p") >= F.col("part")))
    pairs = cells.join(other, near).withColumn("pair", F.xxhash64("group", "band", "part", "b", "p"))
    ends = pairs.select("group", "band", "part", "pair").union(pairs.select("group", "b", "p", "pair")).distinct()
    return placed.join(ends, ["group", "band", "part"]).select("node", "pair")


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, frequent: int = FREQUENT,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Texts are compared in lower case (A-Z), by their distinct runs of ``shingle`` words; a text with fewer
    words has one shingle, all of it. Null and blank texts have none and are linked with nothing. Links
    need a similarity of ``percent`` and more, and are exact but for collisions of 64-bit hashes. A null id
    stays null and joins no group. Other columns are ignored.
    """
    rows = durable(_indexed(docs, doc_id, text, shingle, percent, frequent))
    may = rows.where("same is not null and doc_id is not null")
    sets = durable(may.groupBy(F.col("same").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    entries = may.select(F.col("same").alias("node"), F.explode("entries").alias("entry")).distinct()
    first = entries.groupBy("entry").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = connected(entries.join(first, "entry").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")))
    grouped = durable(sets.join(candidates, "node").withColumnRenamed("root", "group"))

    def compare(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        root = search_links([np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()], percent)
        return pa.table({"a": node, "b": node[root]})

    compared = sets.select("node", "doc_id").join(_comparisons(grouped, percent), "node")  # each set by its first document
    payload = may.select(F.col("same").alias("node"), "doc_id", "keys")
    roots = connected(payload.join(compared, ["node", "doc_id"]).select("pair", "node", "keys").groupBy("pair").applyInArrow(compare, "a long, b long"))
    named = sets.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    named = named.join(smallest, "root").select(F.col("node").alias("same"), "smallest")
    return rows.select("doc_id", "n_shingles", "same").join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id")).alias("component_id"))
