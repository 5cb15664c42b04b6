"""Vector operators against plain computations over the same rows."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from epiwarehouse.llm import jobs, vector_search
from epiwarehouse.llm.vector_codes import Codebooks, compress_vectors
from epiwarehouse.llm.vector_search import top_matches
from epiwarehouse.llm.whitening import product_sums, whiten_vectors

# Names that operators use for what they compute come along as extra columns.
SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, id string, vector int, score double, "
    "rank int, code string, rows int, place int"
)


@pytest.fixture(scope="module")
def vectors():
    """Rows made up for the test: random, repeated and unusable vectors."""
    random = np.random.default_rng(3)
    rows = [(i, random.normal(0, 0.3, 32).astype("float32").tolist(), i % 4 or None) for i in range(300)]
    rows += [(i, rows[7][1], 1) for i in range(300, 360)]
    rows += [(400, None, 1), (401, [0.1] * 31 + [None], 1), (402, [math.nan] * 32, 2)]
    rows += [(403, [0.5] * 31 + [math.inf], 2), (404, [], 2)]
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*r, "x", 1, 0.5, 1, "c", 2, 3) for r in vectors], SCHEMA)


def complete(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


def as_integers(rows, scale):
    return {i: [math.floor(scale * x) for x in vector] for i, vector, _ in complete(rows)}


def test_codes_equal_a_full_comparison_with_every_entry(table, vectors):
    whole = as_integers(vectors, 256)
    parts, width = 16, 2
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:64]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(2):
        for p in range(parts):
            members = defaultdict(list)
            for pieces in cut.values():
                members[nearest(pieces[p], books[p])[1]].append(pieces[p])
            for entry, own in members.items():
                books[p][entry] = [sum(c) // len(own) for c in zip(*own)]
    coded = {i: [nearest(pieces[p], books[p]) for p in range(parts)] for i, pieces in cut.items()}
    errors = {i: sum(d for d, _ in own) for i, own in coded.items()}
    labels = {i: label for i, _, label in vectors}
    by_label = defaultdict(int)
    for i, error in errors.items():
        by_label[labels[i]] += error
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    digest = hashlib.sha256(text.encode()).hexdigest()
    expected = {
        (i, "".join(f"{n:02x}" for _, n in own), errors[i], by_label[labels[i]], digest)
        for i, own in coded.items()
    }
    found = compress_vectors(table).select("id", "code", "error", "label_error", "codebooks_sha256")
    assert {tuple(r) for r in found.collect()} == expected


def test_search_over_neighbour_lists_finds_the_lowest_of_equal_entries():
    entries = np.array([[[5, 5], [0, 0], [5, 5], [10, 0], [0, 0], [0, 10]]])
    wanted = np.array([[5, 5], [5, 0], [0, 0], [5, 6], [-90, 3], [0, 5]])
    best, distance = Codebooks(entries).nearest(wanted)
    squares = ((wanted[:, None] - entries[0]) ** 2).sum(axis=2)
    assert best.ravel().tolist() == squares.argmin(axis=1).tolist()
    assert distance.ravel().tolist() == squares.min(axis=1).tolist()


def test_bit_planes_give_exact_product_sums():
    values = np.random.default_rng(5).integers(-70_000, 90_000, (1000, 6))
    values[:, 3] = 12
    sums, products = product_sums(values)
    assert (sums == values.sum(axis=0)).all()
    assert (products == values.T @ values).all()


def test_whitened_components_have_unit_variance_and_exact_deviation(table, vectors):
    whole = np.array(list(as_integers(vectors, 64).values()))
    n, sums = len(whole), whole.sum(axis=0)
    rows = sorted(whiten_vectors(table, components=10).collect(), key=lambda r: r["id"])
    assert [r["id"] for r in rows] == list(as_integers(vectors, 64))
    assert [int(r["deviation"]) for r in rows] == ((n * whole - sums) ** 2).sum(axis=1).tolist()
    white = np.array([r["whitened"] for r in rows])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(10)).max() < 1e-9
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["rows"] == n
    covariance = np.cov(whole.T, bias=True)
    variances, directions = np.linalg.eigh(covariance)
    assert np.allclose(rows[0]["explained"], variances[::-1][:10] / np.trace(covariance), rtol=1e-9)
    plain = (whole - whole.mean(axis=0)) @ directions[:, ::-1][:, :10] / np.sqrt(variances[::-1][:10])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-8)


def test_large_means_cost_whitening_no_precision(spark):
    random = np.random.default_rng(11)
    values = 200_000 + random.integers(0, 3, (500, 3)) / 64
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    first = whiten_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).first()
    scaled = [[Fraction(x) * 64 for x in v] for v in values.tolist()]
    mean = [sum(c) / len(scaled) for c in zip(*scaled)]
    assert int(first["deviation"]) == sum((500 * (x - m)) ** 2 for x, m in zip(scaled[0], mean))
    assert first["identity_error"] < 1e-9


def test_equal_vectors_have_no_component(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id int, embedding array<double>")
    assert [r["whitened"] for r in whiten_vectors(rows).collect()] == [[], []]


def best_matches(vectors, queries, k):
    whole = as_integers(vectors, 256)
    for q in (i for i in whole if queries(i)):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        yield from ((q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], start=1))


@pytest.mark.parametrize("k,block", [(5, 4096), (70, 7), (1000, 4096)])
def test_matches_equal_a_full_sort(table, vectors, monkeypatch, k, block):
    """Also with queries in several blocks, more ties than wanted, and fewer rows than wanted."""
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block)
    found = top_matches(table.repartition(5), lambda i: i % 20 == 0, k)
    expected = set(best_matches(vectors, lambda i: i % 20 == 0, k))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_repeated_and_missing_ids_in_a_search(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = [tuple(r) for r in top_matches(table, lambda i: i == 0).collect()]
    assert found == [(0, 1, 1, 65536), (0, 2, 1, 65536)]


def test_empty_tables_give_empty_results(table):
    none = table.where("vec_id < 0")
    assert compress_vectors(none).count() == 0
    assert whiten_vectors(none).count() == 0
    assert top_matches(none, lambda i: i % 50 == 0).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5])], "vec_id int, embedding array<double>")
    with pytest.raises(Exception, match="different lengths"):
        whiten_vectors(rows.coalesce(1)).collect()


def test_jobs_cover_the_stored_embeddings(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label")
    stored = [tuple(r) for r in rows.collect()]
    assert jobs.compressed_vectors(spark, root).count() == len(complete(stored))
    white = jobs.whitened_components(spark, root)
    assert white.count() == 32 * len(complete(stored))
    assert white.where("deviation IS NULL OR identity_error > 0.0001").count() == 0
    found = {tuple(r) for r in jobs.nearest_vectors(spark, root).collect()}
    assert found == set(best_matches(stored, lambda i: i % 50 == 0, 5))
