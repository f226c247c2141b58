import math
import random

import pytest

from spindlewatch.llm.top_k import SCORE_LIMIT, quantize, top_k_search
from tests.llm.corpora import sort_rows, table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, vector array<long>, low int, score int"


def search(spark, queries, candidates, k, **options):
    input_dfs = (
        table(spark, [(*row, 0, 0) for row in rows], VECTORS_SCHEMA)
        for rows in (queries, candidates)
    )
    return collect_sorted_tuples(top_k_search(*input_dfs, k, **options))


def brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = {
            i: sum(map(math.prod, zip(query, v)))
            for i, v in candidates
            if i != query_id
        }
        scores = {
            i: max(min(score, SCORE_LIMIT), -SCORE_LIMIT) for i, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return sort_rows(results)


def test_matches_brute_force_with_ties_across_multiple_blocks_and_passes(spark):
    rng = random.Random(3)
    rows = [
        (i, [3, 3, 3] if i % 3 == 0 else rng.choices(range(-5, 6), k=3))
        for i in range(-40, 110)
    ]
    rows.append((200, [0, 0, 0]))
    actual = search(spark, rows[::5], rows, 7, block_rows=20, bin_bits=3)
    assert actual == brute_force(rows[::5], rows, 7)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2, -1]), (2, []), (3, [-4, 1, 9]), (4, [5])]
    rows = [
        *valid_rows,
        (1, [2, -1]),
        (4, [6]),
        (None, [9, 9]),
        (5, None),
        (6, [1, None]),
    ]
    assert search(spark, rows, rows, 5) == brute_force(valid_rows, valid_rows, 5)


def test_scores_beyond_double_precision_stay_exact(spark):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**62), 0])]
    assert search(spark, rows, rows, 2, bin_bits=16) == brute_force(rows, rows, 2)


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_empty_or_single_row_input_returns_no_matches(spark, rows):
    assert search(spark, rows, rows, 5) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.999, -0.001], [math.nan], [-math.inf], [None], None]
    vectors_df = table(spark, enumerate(vectors), "id int, x array<float>")
    assert [
        x
        for _, x in collect_sorted_tuples(
            vectors_df.select("id", quantize("x").alias("x"))
        )
    ] == [[255, -1], *[None] * 4]
