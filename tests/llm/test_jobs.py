"""What the jobs return for the stored documents, against plain computations over whole texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from epiwarehouse.llm import jobs
from tests.llm.test_dedup import strip_key


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root):
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in rows}


def test_copies_keep_the_largest_id(spark, root, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    expected = {
        (i, max(groups[text]), len(groups[text]), i == max(groups[text]), sha256(text)) for i, text in texts.items()
    }
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in jobs.exact_duplicates(spark, root).select(*columns).collect()} == expected


def test_shared_lines_stay_in_the_largest_id(spark, root, texts):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            holders[strip_key(line)].add(doc_id)
    expected = set()
    for doc_id, text in texts.items():
        lines = text.split("\n")
        kept = [
            line for line in lines
            if len(key := strip_key(line)) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id
        ]
        expected.add((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert {tuple(r) for r in jobs.documents_without_shared_lines(spark, root).collect()} == expected
