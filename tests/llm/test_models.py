"""Host verdicts and the two text classifiers on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epiwarehouse.llm.byte_text import (
    BLOCK_BYTES,
    beginning_hashes,
    blocks,
    run_hashes,
    runs,
    word_line_counts,
)
from epiwarehouse.llm.host_quality import HostRules, judge_hosts
from epiwarehouse.llm.quality_model import fit_quality
from epiwarehouse.llm.toxicity import fit_toxicity

WORDS = [a + b for a in ("ba", "co", "du", "fe", "gi", "lo", "mu") for b in ("ran", "tel", "sin", "der", "n")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words)).capitalize() + "."


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, duplicates, len(covered)


def test_measures_and_own_check(make_docs, odd_rows):
    rng = random.Random(1)
    rows = odd_rows + [(50, "a b c d\nx\na b c d\n#x |é\nx\n x"), (51, "a a a a a")]
    rows += [(100 + i, "\n".join(prose(rng, rng.randint(1, 40)) for _ in range(9))) for i in range(40)]
    got = judge_hosts(make_docs(rows)).collect()
    want = []
    for doc_id, text in rows:
        m = measures(text)
        want.append((doc_id, *m, m[0] < 50 or 100 * m[4] > 50 * m[0]))
    keys = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(str(tuple(r[k] for k in keys)) for r in got) == sorted(map(str, want))


def test_bad_hosts_are_rejected_and_small_ones_are_not(make_docs):
    rng = random.Random(4)
    good, bad = prose(rng, 200), "too short"
    rows = [(i, prose(rng, 120), f"good{i % 10}") for i in range(400)]
    rows += [(1000 + i, bad if i % 20 else good, "farm") for i in range(200)]
    rows += [(2000, bad, "new"), (2001, good + " x", "new"), (2002, good, None)]
    got = {r.doc_id: r for r in judge_hosts(make_docs(rows), HostRules()).collect()}
    assert got[1000].host_rejected and not got[1000].base_failed and not got[1000].kept
    assert got[2001].kept and got[2002].kept and not got[2000].kept
    assert all(got[i].kept for i in range(400))


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int, quality int")


@pytest.fixture(scope="module")
def corpus():
    """Texts with insults or with junk in some of them, and their labels."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1200):
        text, toxic, junk = prose(rng, rng.randint(30, 150)), i % 5 == 0, i % 7 == 0
        if toxic:
            words = text.split(" ")
            words[len(words) // 2] = rng.choice(["blockhead", "nitwit", "dunce"])
            text = " ".join(words)
        if junk:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text))
        labels.append((i, int(toxic), int(not junk)))
    return rows, labels


def held_out_accuracy(spark, docs, labels, model, column):
    scored = docs.select("doc_id", model.score(F.col("text")).alias("p")).collect()
    truth = {row[0]: row[column] for row in labels}
    held = [(r.p >= 0.5) == bool(truth[r.doc_id]) for r in scored if r.doc_id % 3 == 0]
    assert all(0 <= r.p <= 1 for r in scored)
    return sum(held) / len(held)


def test_toxicity_on_held_out_texts(spark, make_docs, corpus):
    rows, labels = corpus
    docs = make_docs(rows)
    model = fit_toxicity(docs, labelled(spark, labels), lambda i: i % 3 != 0)
    assert held_out_accuracy(spark, docs, labels, model, 1) > 0.97
    assert len(model.index) < 5000


def test_unseen_forms_of_a_toxic_word_are_caught(spark, make_docs):
    # Invented insults: one stem with endings, of which the held-out texts have some of their own.
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(900):
        words = prose(rng, 60).split(" ")
        if i % 3 == 0:
            words[rng.randrange(60)] = "knavish" + ("xyzv"[i % 4] if i < 600 else "kjqw"[i % 4])
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0), 1))
    docs = make_docs(rows)
    model = fit_toxicity(docs, labelled(spark, labels), lambda i: i < 600)
    scored = docs.where("doc_id >= 600").select("doc_id", model.score(F.col("text")).alias("p"))
    assert all((r.p >= 0.5) == (r.doc_id % 3 == 0) for r in scored.collect())


def test_quality_on_held_out_texts(spark, make_docs, corpus):
    rows, labels = corpus
    docs = make_docs(rows)
    model = fit_quality(docs, labelled(spark, labels), lambda i: i % 3 != 0)
    assert held_out_accuracy(spark, docs, labels, model, 2) > 0.97


def test_a_document_repeated_many_times_is_learnt_once(spark, make_docs, corpus):
    rows, labels = corpus
    rows, labels = rows[:200], labelled(spark, labels[:200])
    once, often = make_docs(rows), make_docs(rows + rows[:1] * 3000)
    for fit in (fit_toxicity, fit_quality):
        scores = [
            [r.p for r in once.select("doc_id", fit(docs, labels, lambda i: i.isNotNull())
             .score(F.col("text")).alias("p")).orderBy("doc_id").collect()]
            for docs in (once, often)
        ]
        assert scores[0] == scores[1]


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_odd_texts_and_missing_labels(spark, make_docs, odd_rows, fit):
    docs = make_docs(odd_rows)
    odd_labels = [(1, 1, 0), (2, 0, 1), (4, None, None), (None, 1, 1), (5, 1, 1), (5, 0, 0), (99, 0, 0)]
    for labels in (odd_labels, []):
        model = fit(docs, labelled(spark, labels), lambda i: i.isNotNull())
        scores = [r.p for r in docs.select(model.score(F.col("text")).alias("p")).collect()]
        assert len(scores) == len(odd_rows) and all(0 <= p <= 1 for p in scores)
        assert make_docs([]).select(model.score(F.col("text"))).count() == 0


def test_empty_host_table(make_docs):
    assert judge_hosts(make_docs([])).count() == 0


def test_hashes_do_not_depend_on_where_a_run_lies_in_a_long_text():
    long_run = b"ab" * BLOCK_BYTES
    pieces = [b"word", b"x" * (BLOCK_BYTES - 7), b"word", long_run, b"word", b"y", long_run, b"wore"]
    data = np.frombuffer(b" ".join(pieces), dtype=np.uint8)
    starts, ends = runs(data != 32, np.array([0, len(data)]))
    together = run_hashes(data, starts, ends)
    alone = [
        run_hashes(np.frombuffer(p, dtype=np.uint8), np.array([0]), np.array([len(p)]))[0] for p in pieces
    ]
    assert together.tolist() == alone
    assert len(set(alone)) == 5
    assert beginning_hashes(data, starts, 1)[5] == together[5]


def test_counts_of_a_text_longer_than_a_block():
    rng = np.random.default_rng(5)
    lines = [" ".join(f"w{i}" for i in rng.integers(0, 300, rng.integers(0, 9))) for _ in range(60_000)]
    text = "\n".join(lines)
    assert len(text) > 2 * BLOCK_BYTES
    (block,) = blocks(pa.array([text]))
    counts = word_line_counts(block)
    words = text.split()
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    filled = [line for line in lines if line]
    assert counts.words[0] == len(words)
    assert counts.distinct_words[0] == len(set(words))
    assert counts.repeated_words[0] == len(repeated)
    assert counts.lines[0] == len(filled)
    assert counts.duplicate_lines[0] == len(filled) - len(set(filled))
