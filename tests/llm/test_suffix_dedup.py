import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spindlewatch.llm import queries
from spindlewatch.llm.suffix_dedup import compute_bucket_pointers, remove_repeats
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)
from tests.support.frames import read_stored_rows


def brute_force(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + min_length]) for i in range(len(t) - min_length + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        duplicate_mask = np.zeros(len(text), np.bool_)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + min_length] = True
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask.tobytes())]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_equals_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(corpus(spark, rows), min_length, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, [*map(tuple, r.spans)], bytes(r.kept)) for r in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_length))


@given(st.text("ab", min_size=1, max_size=80), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_by_prefix(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    pointers = compute_bucket_pointers(data, np.zeros(len(data), np.int64), depth)
    pairs = sorted(
        {(text[i : i + depth], pointers[i]) for i in range(len(text) - depth + 1)}
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(pairs, pairs[1:]))


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    passage = random_text(200, 1, list("abcdefgh"))
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "éè"),
        *(f"{delimiter}{passage[200:399]}{delimiter}" for delimiter in "12"),
        "x" * 200,
        "y" * 201,
        "<" + "z" * 5000 + ">",
        "abc" * 1500,
        passage[400:500],
        passage[500:600],
        f"{random_text(90, 2)} | {random_text(30, 3)} # {random_text(90, 2)}",
        edge_case_rows()[3][1][65_000:70_000],
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *edge_case_rows(), (None, texts[0])], 200
    )


def test_splits_skewed_anchors_without_missing_repeats(spark, without_broadcasts):
    line = "a common line"
    rows = [
        (
            i,
            f"{random_text(4, i, ['a', 'b'])}{line}{random_text(4, 999 - i, ['a', 'b'])}",
        )
        for i in range(90)
    ]
    assert_equals_brute_force(spark, rows, 24, anchor_bytes=100)


def test_handles_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeats(corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        remove_repeats(corpus(spark, []), 1)


def test_repeated_passages_query_matches_brute_force(spark, tables):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(tables, "documents")
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, tables)) == sort_rows(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force(rows, 200)
    )
