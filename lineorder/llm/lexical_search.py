"""Ranked lexical search: the best documents for each of many queries, by term frequency and rarity.

What a term adds to a document's score depends on how often it occurs there and on the document's
normaliser, a whole number that grows with its length. The index is stratified by that number:

* Documents are dealt by normaliser, and by id within one, so that a normaliser that many documents share is
  cut over several tasks.
* In a stratum, the postings of a term are ordered by frequency, and what each frequency adds is computed once.
* The highest frequency of each term bounds what any document of the stratum can score. A query visits
  strata in the order of their bounds, and ends at the first that can't reach its best documents so far.

Only terms that a query asks for are indexed. Queries go in blocks of bounded size, one pass over the texts each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineorder.llm.textarrays import not_letter_or_digit, pieces, words_of
from lineorder.plans.sizing import durable

TOP = 10
LENGTH_PERCENT = 90
#: Terms of the queries in a block, on average.
BLOCK_TERMS = 1 << 20
#: Postings that a task holds at a time, and in an exchanged partition on average.
HELD_POSTINGS = 2_000_000
NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Term numbers of all queries of a block; ``first[q]`` is where those of query ``q`` begin."""

    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray


def _term_hashes(column: pa.Array):
    words = words_of(column, lower=True, separators=not_letter_or_digit())
    return words, words.hashes()


def _asked(items: DataFrame) -> DataFrame:
    """Distinct rows (id, text) of the queries with their distinct terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, hashes = _term_hashes(batch.column("text"))
            terms = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))], names=["row", "item_id", "terms"])

    rows = items.distinct().select(F.xxhash64("item_id", "text").alias("row"), "item_id", "text")
    return rows.mapInArrow(run, f"row long, item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>")


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Rows (doc_id, n, terms, counts) for each document with a term: n counts all of its terms, the arrays those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, hashes = _term_hashes(batch.column("text"))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            keys, counts = np.unique(words.text_of()[known] * len(vocabulary) + place[known], return_counts=True)
            cuts = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(values.astype(np.int32))) for values in (keys % len(vocabulary), counts)]
            table = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts.astype(np.int64)), *lists], names=["doc_id", "n", "terms", "counts"])
            yield table.filter(pa.array(words.counts > 0))

    return docs.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The best documents of each query so far, equal scores by ascending id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.ids = [np.zeros(0, np.int64)] * queries
        self.scores = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)  # a score below this can't enter

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.least[query]
        ids, scores = np.concatenate([self.ids[query], ids[enough]]), np.concatenate([self.scores[query], scores[enough]])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids[query], self.scores[query] = ids[order], scores[order]
        if len(order) == self.top:
            self.least[query] = scores[order[-1]]


def search_strata(best: Best, queries: Queries, norms: np.ndarray, ids: np.ndarray, first: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> int:
    """Look for better documents among these, in ascending order of ``norms``; returns how many visits of a query to a stratum that took.

    Document ``d`` has the postings from ``first[d]`` on.
    """
    begins = np.flatnonzero(np.diff(norms, prepend=-1))
    n_strata, n_terms = len(begins), len(queries.weights)
    stratum = np.repeat(np.arange(n_strata), np.diff(np.append(begins, len(norms))))
    document = np.repeat(np.arange(len(ids)), np.diff(first))
    # Postings by stratum and term, the highest count first; equal counts of a list share one impact.
    key = stratum[document] * n_terms + terms
    order = np.lexsort((-counts, key))
    key, document, counts = key[order], document[order], counts[order].astype(np.int64)
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (counts[1:] != counts[:-1])
    tf = counts[fresh]
    impact = (1_000_000_000 * tf // (1000 * tf + 8 * norms[begins][key[fresh] // n_terms]) * queries.weights[key[fresh] % n_terms])[np.cumsum(fresh) - 1]
    lists = np.flatnonzero(np.diff(key, prepend=-1))
    ends, highest, key = np.append(lists[1:], len(key)), impact[lists], key[lists]

    of_term = np.argsort(key % n_terms, kind="stable")
    at = np.searchsorted((key % n_terms)[of_term], np.arange(n_terms + 1))

    visits = 0
    score = np.zeros(len(ids), np.int64)
    for q in range(len(queries.first) - 1):
        own = np.sort(np.concatenate([of_term[at[t] : at[t + 1]] for t in queries.terms[queries.first[q] : queries.first[q + 1]]]))
        if not len(own):
            continue
        starts = np.flatnonzero(np.diff(key[own] // n_terms, prepend=-1))
        bounds = np.add.reduceat(highest[own], starts)
        cuts = np.append(starts, len(own))
        for s in np.argsort(-bounds, kind="stable"):
            if bounds[s] < best.least[q]:
                break
            visits += 1
            found = np.concatenate([np.arange(lists[i], ends[i]) for i in own[cuts[s] : cuts[s + 1]]])
            low, high = document[found].min(), document[found].max() + 1
            np.add.at(score, document[found], impact[found])
            hit = low + np.flatnonzero(score[low:high])
            best.add(q, ids[hit], score[hit])
            score[low:high] = 0
    return visits


def _found(index: DataFrame, queries: Queries, rows: np.ndarray, top: int) -> DataFrame:
    """The best documents of each query in each task: row, doc_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(rows), top)
        held, postings = [], 0

        def search() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [table.column(c).combine_chunks() for c in ("terms", "counts")]
            sizes = np.diff(lists[0].offsets.to_numpy())
            search_strata(best, queries, table.column("norm").to_numpy(), table.column("doc_id").fill_null(int(NO_ID)).to_numpy(),
                          np.concatenate([[0], np.cumsum(sizes)]), *(x.flatten().to_numpy() for x in lists))

        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= HELD_POSTINGS:
                search()
                held, postings = [], 0
        if held:
            search()
        sizes = [len(i) for i in best.ids]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows, sizes), pa.int64()), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (best.ids, best.scores))], names=["row", "doc_id", "score"])

    return index.mapInArrow(run, "row long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each item: item_id, rank from 1, doc_id, score.

    Terms are runs of letters, digits and all characters beyond ASCII, with A-Z in lower case. Each term that
    an item and a document share adds its rarity times a part that grows with its occurrences and
    shrinks with the document's length. Equal scores go by ascending id; documents without an id come
    last among them. Documents that share nothing with an item aren't listed, so null and empty texts on
    either side give no rows. Repeated documents are each ranked; equal rows of ``items`` are one item, and
    different ones with the same id are ranked each on its own. Other columns are ignored.
    """
    source = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    asked = durable(_asked(items.select(items[item_id].alias("item_id"), items[item_text].alias("text"))).where(F.size("terms") > 0))
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS + 1
    found = [_rank_block(source, asked.where(F.pmod("row", F.lit(blocks)) == block), top) for block in range(blocks)]
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best


def _rank_block(source: DataFrame, asked: DataFrame, top: int) -> DataFrame:
    queries = sorted(asked.select("row", "terms").collect())  # BLOCK_TERMS terms
    rows = np.array([q.row for q in queries], np.int64)
    sizes = [len(q.terms) for q in queries]
    vocabulary, terms = np.unique(np.array([t for q in queries for t in q.terms], np.int64).view(np.uint64), return_inverse=True)
    counted = durable(_term_counts(source, vocabulary if len(vocabulary) else np.zeros(1, np.uint64)))
    documents, words, postings = counted.agg(F.count("*"), F.sum("n"), F.sum(F.size("terms"))).first()
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row for each term of the block
    weights = np.zeros(max(len(vocabulary), 1), np.int64)
    for term, df in held:
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    norm = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {documents}L) div {words or 1}L")
    strata = counted.where(F.size("terms") > 0).select(norm.alias("norm"), "doc_id", "terms", "counts")
    parts = max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), (postings or 0) // HELD_POSTINGS + 1)
    index = strata.repartitionByRange(parts, "norm", "doc_id").sortWithinPartitions("norm", "doc_id")
    best = _found(index, Queries(terms, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), weights), rows, top)
    # As many rows a query as there are tasks, times ``top``: sorted, not collected.
    ranked = best.selectExpr("row", "doc_id", "score", "row_number() over (partition by row order by score desc, doc_id) as rank").where(F.col("rank") <= top)
    return ranked.join(asked.select("row", "item_id"), "row").select("item_id", F.col("rank").cast("int").alias("rank"), F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")).alias("doc_id"), "score")
