"""Test joining documents to label tables below and above the broadcast threshold."""

import pytest

from tests.llm.support import EDGE_CASE_ROWS, normalize_rows, make_edge_case_documents
from tests.support import frame
from wakeline.llm.training import get_labelled_texts


@pytest.mark.parametrize(
    ("broadcast_rows", "sieve_words"), [(1000, 1), (1, 1), (1, 1000)]
)
def test_returns_exactly_the_labelled_documents(
    spark, monkeypatch, broadcast_rows, sieve_words
):
    monkeypatch.setattr("wakeline.scaling.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("wakeline.llm.training.SIEVE_WORDS", sieve_words)
    rows = EDGE_CASE_ROWS + [(doc_id, f"text {doc_id}") for doc_id in range(100, 400)]
    label_by_id = {doc_id: doc_id % 2 for doc_id in (3, 5, 7, *range(100, 500, 3))}
    labels = frame(
        spark,
        [*label_by_id.items(), (5, 0), (9, None), (None, 1)],
        "doc_id int, good int",
    )

    expected = [
        (doc_id, text, bool(label_by_id[doc_id]))
        for doc_id, text in rows
        if doc_id in label_by_id
    ]
    labelled_df = get_labelled_texts(
        make_edge_case_documents(spark, rows), labels, "good"
    )
    assert normalize_rows(labelled_df.collect()) == normalize_rows(expected)
