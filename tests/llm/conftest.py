"""Small document tables made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    # Names that operators use for what they compute.
    "kept boolean, hash string, label int, score double, tokens bigint, host string, dropped int, "
    "mix_pass int, whole_passes int, last_order int, _mix_source string, document string, slice int"
)


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def make(rows):
        full = [
            (r[0], r[1], "en", r[2] if len(r) > 2 else "site", len(r[1] or ""), False, "x", 7, 0.5,
             3, "h", 1, 1, 2, 3, "m", "d", 4)
            for r in rows
        ]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Missing, empty and blank texts, repeated rows, a missing id and a very long text."""
    return [
        (1, None), (2, ""), (3, " \n\t"), (4, "one"), (4, "one"), (None, "one"), (5, "a b c d e"),
        (6, "lorem ipsum dolor " * 20_000), (7, "x" * 50_000), (8, "\n\n"), (9, "ünï cödé 漢字 🙂 ok"),
    ]
