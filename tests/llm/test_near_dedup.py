import random
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from spindlewatch.llm.components import connected_components
from spindlewatch.llm.near_dedup import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    corpus,
    sort_rows,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
)

MINHASH = CirculantMinHash(shingle_words=3, threshold=0.85)


def brute_force(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))}
        )
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(valid_docs, 2):
        if 100 * len(shingles_a & shingles_b) >= 85 * len(shingles_a | shingles_b):
            low, high = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: low if label == high else label
                for doc_id, label in group_ids.items()
            }
    return sort_rows(
        (i, len(shingles), group_ids[i], i == group_ids[i])
        for (i, _), shingles in zip(rows, shingle_sets)
    )


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{seed}"
    return " ".join(words)


def test_signatures_use_circulant_shifts_and_estimate_jaccard_similarity():
    initial_perm, circulant_perm = MINHASH.permutations()
    shifts = sliding_window_view(circulant_perm, MINHASH.n_bands * MINHASH.band_rows)
    texts = [
        random_text(3000, 1).encode(),
        apply_random_edits(random_text(3000, 1), 300, 2).encode(),
    ]
    hashes_a, hashes_b = map(MINHASH.shingle_hashes, texts)
    signatures = [
        MINHASH.signature(hashes, initial_perm, shifts)
        for hashes in (hashes_a, hashes_b)
    ]
    permuted_indices = initial_perm[hashes_a >> np.uint64(44)]
    assert (
        signatures[0][77]
        == np.roll(circulant_perm[: len(initial_perm)], -77)[permuted_indices].min()
    )
    similarity = len(np.intersect1d(hashes_a, hashes_b)) / len(
        np.union1d(hashes_a, hashes_b)
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.12
    )


def test_groups_match_brute_force_on_chains_threshold_and_edge_cases(spark):
    words = [f"w{i}" for i in range(300)]
    chain = [" ".join(words[7 * i : 7 * i + 102]) for i in (5, 0, 3, 1, 4, 2)]
    at_threshold = [" ".join(f"v{i}" for i in range(n)) for n in (22, 19)]
    below_threshold = [" ".join(f"u{i}" for i in range(n)) for n in (21, 18)]
    short_texts = ["One two", "one\tTWO ", "two one", "é", "É", "", None]
    long_near_duplicate = apply_random_edits(edge_case_rows()[3][1], 200, 1)
    rows = [
        *enumerate(
            [*chain, *at_threshold, *below_threshold, *short_texts, long_near_duplicate]
        ),
        *edge_case_rows(),
    ]
    rows += [(None, chain[0]), (2000, "é"), (2000, "two one")]
    assert collect_sorted_tuples(
        find_near_duplicate_groups(corpus(spark, rows), MINHASH)
    ) == brute_force(rows)


def test_finds_all_matches_in_skewed_lsh_buckets(spark, without_broadcasts):
    # A single one-row LSH band over a tiny hash universe puts all texts in the same bucket.
    skewed_minhash = CirculantMinHash(
        3, 0.85, band_rows=1, miss_rate=0.2, universe_bits=1
    )
    base_text = random_text(100, 1)
    passage = random_text(60, 2)
    overlapping_texts = [f"{passage} {random_text(40, 100 + i)}" for i in range(30)]
    texts = [
        *overlapping_texts,
        *(apply_random_edits(text, 1, 7) for text in overlapping_texts[5:15]),
        *[base_text] * 20,
    ]
    texts += [apply_random_edits(base_text, 1 + i % 3, i) for i in range(40)]
    rows = [*enumerate(texts)]
    groups_df = find_near_duplicate_groups(
        corpus(spark, rows), skewed_minhash, chunk_shingles=1000
    )
    assert collect_sorted_tuples(groups_df) == brute_force(rows)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(1, 60), 59)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, i) for i in range(100, 140)]
    root_by_node = dict(
        connected_components(table(spark, edges, "node long, parent long")).collect()
    )
    assert root_by_node == dict.fromkeys(range(2, 60), 1) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = corpus(
        spark,
        [
            (2, random_text(200, 1)),
            (1, apply_random_edits(random_text(200, 1), 2, 1)),
            *edge_case_rows(),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [i for (i,) in collect_sorted_tuples(deduplicated_df, "doc_id")] == [
        1,
        *range(1000, 1005),
        None,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).isEmpty()
