"""Each operator against a direct reading of its rule on small made-up texts."""

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineorder.llm import decontamination, language_model, lines, mixing, near_duplicates, quality, repeats, substrings, tokens

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text, lower=False):
    return WORD.findall((text or "").translate(LOWER) if lower else text or "")


def windows(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def covered(n, starts, length):
    return [any(s <= i < s + length for s in starts) for i in range(n)]


def by_id(frame, *columns):
    return {row["doc_id"]: tuple(row[c] for c in columns) for row in frame.collect()}


def test_repeated_passages(documents, texts):
    first = {}
    for i, text in texts:
        for w in windows(words(text), 13):
            first.setdefault(w, i)
    expected = {}
    for i, text in texts:
        own = words(text)
        gone = covered(len(own), [s for s, w in enumerate(windows(own, 13)) if first[w] < i], 13)
        expected[i] = (len(own), sum(gone), " ".join(w for w, g in zip(own, gone, strict=True) if not g))
    assert by_id(repeats.drop_repeated_passages(documents), "n_words", "n_removed", "kept_text") == expected


def test_repeated_strings(documents, texts):
    length = 60
    data = {i: (text or "").encode() for i, text in texts}
    found = Counter(t[s : s + length] for t in data.values() for s in range(len(t) - length + 1))
    expected = {}
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for s in range(len(t) - length + 1):
            if found[t[s : s + length]] > 1:
                gone[s : s + length] = True
        expected[i] = (len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone]))
    assert by_id(substrings.drop_repeated_strings(documents, length), "n_bytes", "n_removed", "kept") == expected


def test_near_duplicate_groups(documents, texts):
    sets = {i: set(windows(w, 5)) or ({tuple(w)} if w else set()) for i, text in texts for w in [words(text, lower=True)]}
    group = {i: i for i in sets}
    for _ in sets:  # until labels no longer spread
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    expected = {i: (len(sets[i]), group[i]) for i in sets}
    assert by_id(near_duplicates.near_duplicate_groups(documents), "n_shingles", "component_id") == expected
    assert by_id(near_duplicates.near_duplicate_groups(documents, frequent=3), "n_shingles", "component_id") == expected


def test_large_groups_are_compared_in_cells(documents, monkeypatch):
    whole = by_id(near_duplicates.near_duplicate_groups(documents), "component_id")
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 200)
    assert by_id(near_duplicates.near_duplicate_groups(documents), "component_id") == whole


@pytest.mark.parametrize("keep_first", [False, True])
def test_shared_lines(documents, texts, keep_first):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    split = {i: (text or "").split("\n") for i, text in texts}
    holders = defaultdict(set)
    for i, own in split.items():
        for line in own:
            holders[key(line)].add(i)
    expected = {}
    for i, own in split.items():
        kept, seen = [], set()
        for line in own:
            shared = key(line) != "" and len(holders[key(line)]) >= 10
            if not shared or (keep_first and min(holders[key(line)]) == i and key(line) not in seen):
                kept.append(line)
            seen.add(key(line))
        expected[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    assert by_id(lines.drop_shared_lines(documents, keep_first=keep_first), "n_lines", "n_dropped", "kept_text") == expected


def test_repetition_measures(documents, texts):
    got = by_id(quality.repetition_rules(documents), "n_words", "n_dup_lines", "n_repeat_words", "kept")
    for i, text in texts:
        own = words(text)
        times = Counter(windows(own, 5))
        repeated = sum(covered(len(own), [s for s, w in enumerate(windows(own, 5)) if times[w] > 1], 5))
        full = [line for line in (text or "").split("\n") if words(line)]
        assert got[i][:3] == (len(own), len(full) - len(set(full)), repeated)
        assert not got[i][3] or (len(own) >= 10 and 100 * repeated <= 20 * len(own))
    assert quality.keep_good(documents).columns == documents.columns


def test_repetitive_texts_fail_and_clean_ones_stay(spark):
    fresh = [f"w{i * 7919 % 10007}" for i in range(400)]  # no word twice

    def between(phrase, gap, n=30):
        return " ".join(" ".join([phrase, *fresh[i * gap : (i + 1) * gap]]) for i in range(n))

    quoted = " ".join(fresh[:9])
    texts = {
        "two words": (between("buy now", 4), False),
        "three words": (between("click right here", 6), False),
        "four words": (between("only for you today", 8), False),
        "short lines": ("\n".join(f"{' '.join(fresh[i * 8 : i * 8 + 8])}\nread more now" for i in range(30)), False),
        "long words": (f"{'extraordinarily ' * 4}long {' '.join(fresh[:30])} {'extraordinarily ' * 4}long {' '.join(fresh[30:60])}", False),
        "clean": (" ".join(fresh), True),
        "rare phrase": (between("of the", 40, 10), True),
        "quoted once more": (f"{quoted}\n{' '.join(fresh[9:110])}\n{quoted}", True),
        "short, a pair twice": (f"{' '.join(fresh[:8])} of the {' '.join(fresh[8:12])} of the end", True),
    }
    docs = spark.createDataFrame([(name, text) for name, (text, _) in texts.items()], "doc_id string, text string")
    rows = {row.doc_id: row for row in quality.repetition_rules(docs).collect()}
    assert {name: row.kept for name, row in rows.items()} == {name: kept for name, (_, kept) in texts.items()}
    assert not any(row.base_failed for row in rows.values())
    assert math.isclose(rows["two words"].top_2_share, 30 * 6 / rows["two words"].word_chars)


def test_token_counts_equal_the_library(documents, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts}
    assert by_id(tokens.count_tokens(documents), "n_bytes", "n_tokens") == expected


def test_language_model(documents, texts):
    out = lambda i: i % 7 == 2
    split = {i: [*words(t, lower=True), None] for i, t in texts}
    counts = Counter(w for i, own in split.items() if not out(i) for w in own)
    pairs = Counter(p for i, own in split.items() if not out(i) for p in zip([None, *own], own, strict=False))
    total, distinct = sum(counts.values()), len(counts)

    def mixed(before, word):
        alone = (counts[word] + 1) / (total + distinct + 1)
        power = int(math.log2(pairs[before, word])) if pairs[before, word] else None
        together = 0 if power is None else (2**power + 2 ** (power + 1) - 1) / 2  # the middle of its range
        return 0.1 * min(together / counts[before], 1) + 0.9 * alone if counts[before] else alone

    rows, same = language_model.score_texts(documents, F.col("doc_id") % 7 == 2).collect(), []
    for row in rows:
        own = split[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (out(row.doc_id), len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own), rel_tol=1e-9)
        # The filter may take a pair for one seen more often, but never for a rarer one.
        plain = sum(math.log10(mixed(*p)) for p in zip([None, *own], own, strict=False))
        same.append(math.isclose(row.score, plain, rel_tol=1e-9))
        assert same[-1] or plain < row.score < plain + 0.02 * len(own) + 3
    assert sum(same) > 0.8 * len(same)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_pair_filter():
    keys = np.random.default_rng(2).integers(0, 1 << 63, 60_000, np.uint64)
    counts = np.random.default_rng(3).geometric(0.2, 40_000)
    powers = language_model.PairFilter(keys[:40_000], counts).powers(keys)
    right = np.concatenate([np.floor(np.log2(counts)) + 1, np.zeros(20_000)])
    assert (powers >= right).all()
    assert (powers == right).mean() > 0.995
    assert language_model.PairFilter(keys[:0], counts[:0]).powers(keys).max() == 0


def test_a_pair_seen_once_is_known(spark):
    rows = [(1, "red fox"), (2, "old owl"), (3, "red fox"), (4, "red owl")]  # the last two are held out
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = by_id(language_model.score_texts(docs, F.col("doc_id") > 2), "base_score", "score")
    assert math.isclose(scores[3][0], scores[4][0])
    assert scores[3][1] > scores[4][1]


def test_contamination(spark, documents, texts):
    plain = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, texts[3][1]), (12, " ".join((texts[70][1] or "").split()[-30:]).upper()), (2, "one"), (3, None), (4, "...")]
    passages = defaultdict(set)
    for i, text in items:
        own = plain.findall((text or "").translate(LOWER))
        for w in windows(own, min(10, len(own))) if own else []:
            passages[w].add(str(i))
    expected = {}
    for i, text in texts:
        own, hit, found = plain.findall((text or "").translate(LOWER)), set(), set()
        for n in {len(p) for p in passages}:
            for s, w in enumerate(windows(own, n)):
                if w in passages:
                    hit |= set(range(s, s + n))
                    found |= passages[w]
        expected[i] = (len(own), len(hit), sorted(found))
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert by_id(decontamination.find_contamination(documents, frame), "n_words", "n_hit", "item_ids") == expected


def test_mix_reaches_its_targets(documents, texts):
    rows = mixing.mix_sources(documents).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row["size"] == len(words(dict(texts)[row.doc_id])) and 0 <= row.taken <= 3 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = dict(zip(names, [5, 2, 1] * 9, strict=False))
    level = next(x / 100 for x in range(10**7) if sum(min(3 * sizes[s], x / 100 * weight[s]) for s in names) >= sum(sizes.values()))
    for s in names:
        assert abs(taken[s] - targets[s]) <= 1 and abs(targets[s] - min(3 * sizes[s], level * weight[s])) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(documents.repartition(5)).collect()))


def test_empty_tables_and_null_columns(spark, documents):
    empty = documents.where("false")
    nothing = spark.createDataFrame([(None, None, None)] * 2, "doc_id long, text string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    for operator in (repeats.drop_repeated_passages, substrings.drop_repeated_strings, near_duplicates.near_duplicate_groups, lines.drop_shared_lines,
                     quality.repetition_rules, tokens.count_tokens, mixing.mix_sources, lambda d: decontamination.find_contamination(d, items),
                     lambda d: language_model.score_texts(d, F.lit(False))):
        assert operator(empty).count() == 0
        assert len(operator(nothing).collect()) == 2
