"""Source mixing, sequence packing and the whole pipeline."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from epiwarehouse.llm.sequence_packing import Packer, pack_documents
from epiwarehouse.llm.source_mixing import mix_sources, mixing_plan


@pytest.fixture(scope="module")
def sources(make_docs):
    rng = random.Random(3)
    sizes = {"big": 3000, "middle": 600, "small": 150, None: 150}
    rows = [
        (n, " word" * rng.randint(1, 60), source)
        for n, source in enumerate(s for s, count in sizes.items() for _ in range(count))
    ]
    return make_docs(rows)


def shares_of(plan):
    return {r.source: r.weight for r in plan.collect()}


def test_repeats_stay_within_the_limit_and_nothing_is_lost(sources):
    plan = mixing_plan(sources, max_repeats=3.0)
    mixed = mix_sources(sources, plan)
    times, tokens = defaultdict(int), defaultdict(int)
    for r in mixed.select("doc_id", "source", "text").collect():
        times[r.doc_id] += 1
        tokens[r.source] += r.text.count("word")
    assert set(times) == {r.doc_id for r in sources.collect()}
    assert max(times.values()) == 3 and min(times.values()) == 1
    total = sum(tokens.values())
    for source, weight in shares_of(plan).items():
        assert abs(tokens[source] / total - weight) < 0.005


def test_weights_hold_all_along_the_mix(spark, sources):
    weights = shares_of(mixing_plan(sources, max_repeats=2.0))
    rows = corpus_pipeline.mix(spark, sources, "").select("doc_id", "source", "text").collect()
    tenth = len(rows) // 10
    for start in range(0, 10 * tenth, tenth):
        tokens = defaultdict(int)
        for r in rows[start : start + tenth]:
            tokens[r.source] += r.text.count("word")
        total = sum(tokens.values())
        assert all(abs(tokens[source] / total - weight) < 0.04 for source, weight in weights.items())
    places = defaultdict(list)
    for place, r in enumerate(rows):
        places[r.doc_id].append(place)
    twice = [at[1] - at[0] for at in places.values() if len(at) == 2]
    assert len(twice) >= 300 and sum(twice) / len(twice) > 0.4 * len(rows)


def test_target_entropy_and_budget(sources):
    plan = mixing_plan(sources, target_entropy=1.2, budget=20_000)
    weights = shares_of(plan)
    assert math.isclose(-sum(w * math.log(w) for w in weights.values()), 1.2, abs_tol=1e-3)
    texts = mix_sources(sources, plan).select("text").collect()
    assert abs(sum(r.text.count("word") for r in texts) - 20_000) < 4 * 60


def test_texts_without_blanks_count_in_full(make_docs):
    rows = [(n, "漢字仮名交じり文" * 40, "unspaced") for n in range(100)]
    rows += [(100 + n, " word" * 20, "spaced") for n in range(100)]
    plan = {r.source: r for r in mixing_plan(make_docs(rows)).collect()}
    assert plan["unspaced"].tokens > 10 * plan["spaced"].tokens == 20_000
    assert round(plan["unspaced"].passes, 3) == 1 and round(plan["spaced"].passes, 3) == 2


def test_odd_documents_can_be_mixed(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    mixed = mix_sources(docs, mixing_plan(docs))
    assert mixed.columns == [*[c for c in docs.columns if c != "mix_pass"], "mix_pass", "mix_order"]
    assert mixed.count() == len(odd_rows)
    none = make_docs([])
    assert mix_sources(none, mixing_plan(none)).count() == 0


def test_windows_are_whole_and_close_leaves_one_short():
    rng, packer = np.random.default_rng(1), Packer(64)
    windows, given = [], {}
    for doc_id in range(3000):
        given[doc_id] = rng.integers(0, 1000, rng.integers(1, 150))
        windows += packer.add(doc_id, given[doc_id])
    early = len(windows)
    windows += packer.close()
    sizes = [sum(len(p.ids) for p in w) for w in windows]
    assert all(size == 64 for size in sizes[:-1]) and early > 0.9 * len(windows)
    found = defaultdict(list)
    for p in (p for w in windows for p in w):
        found[p.doc_id].append(p)
    for doc_id, ids in given.items():
        pieces = sorted(found[doc_id], key=lambda p: p.start)
        assert np.array_equal(np.concatenate([p.ids for p in pieces]), ids)


def test_pieces_hold_every_id_once(make_docs, odd_rows):
    rows = [r for r in odd_rows if r[0] != 4] + [(70, "<|endoftext|> it's  fine\n\n ok"), (71, "a b")]
    pieces = pack_documents(make_docs(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids.tolist() == want and own[0].doc_tokens == len(want)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pack_documents(make_docs([])).count() == 0


def test_very_long_runs_of_white_space_are_packed(make_docs):
    rows = [(1, "a b"), (2, "a" + " " * 1_100_000 + "b <|endoftext|>"), (3, "\n" * 1_100_000)]
    pieces = pack_documents(make_docs(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_pipeline_stages_keep_document_columns(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == first.columns
    assert 0 < docs.select("text").distinct().count() <= first.count()
    assert corpus_pipeline.run(spark, root).count() > 0
