from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest

from spindlewatch.llm import queries
from spindlewatch.llm.mixing import mix_sources, repeating_weights, allocate_by_weight
from tests.llm.corpora import corpus, edge_case_rows, random_text, collect_sorted_tuples
from tests.support.frames import get_executed_plan, read_stored_rows

SOURCE_FIELD = ", source string"
BLOCK_SIZE = 16
ROWS = [
    (i, random_text(5 + i % 40, i), ["web", "web", "books", "Z", None][i % 5])
    for i in range(200)
]


def run_mix_sources(docs_df, **options):
    return mix_sources(
        docs_df, repeating_weights(3, 1, 2), 1.5, 2, BLOCK_SIZE, **options
    )


@pytest.fixture(scope="module")
def pieces(spark):
    docs_df = corpus(spark, ROWS, SOURCE_FIELD)
    return run_mix_sources(docs_df).texts(docs_df).orderBy("slot", "position").collect()


def test_allocation_redistributes_excess_above_source_caps():
    sizes = {"a": 10, "b": 100, "c": 40, "d": 0}
    weights = {"a": 3, "b": 1, "c": 2, "d": 5}
    assert allocate_by_weight(sizes, weights, Fraction(225), 2) == {
        "a": 20,
        "b": 125,
        "c": 80,
        "d": 0,
    }
    assert allocate_by_weight(sizes, {"a": 1}, Fraction(225), 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        "d": 0,
    }
    with pytest.raises(ValueError):
        allocate_by_weight(sizes, {"a": -1}, Fraction(1), 2)


def test_slots_are_single_source_with_at_most_one_partial_block_per_source(pieces):
    partial_block_counts = Counter()
    for _, slot_pieces in groupby(pieces, lambda piece: piece.slot):
        offset, sources = 0, set()
        for piece in slot_pieces:
            assert piece.position == offset
            words = ROWS[piece.doc_id][1].split()[piece.first_word :][: piece.n_words]
            assert piece.text.split() == words
            offset += piece.n_words
            sources.add(piece.source)
        assert len(sources) == 1 and offset <= BLOCK_SIZE
        partial_block_counts[sources.pop()] += offset < BLOCK_SIZE
    assert max(partial_block_counts.values()) <= 1


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = [piece.source for piece in pieces if piece.position == 0]
    totals = Counter(schedule)
    prefix_counts = Counter()
    for n, source in enumerate(schedule, start=1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[s] - n * totals[s] / len(schedule)) < 4 for s in totals
        )


def test_source_completes_epoch_before_reshuffling(pieces):
    doc_starts = [
        piece for piece in pieces if piece.source == "Z" and piece.first_word == 0
    ]
    assert [piece.epoch for piece in doc_starts] == [0] * 40 + [1] * 40
    assert [piece.doc_id for piece in doc_starts[:40]] != [
        piece.doc_id for piece in doc_starts[40:]
    ]


def test_mix_is_independent_of_row_order_and_partitioning(spark, pieces):
    expected_word_counts = Counter()
    for piece in pieces:
        expected_word_counts[piece.doc_id] += piece.n_words
    usage_df = run_mix_sources(
        corpus(spark, ROWS[::-1], SOURCE_FIELD).repartition(5)
    ).usage()
    assert "Python" not in get_executed_plan(
        usage_df
    ) and "Arrow" not in get_executed_plan(usage_df)
    assert (
        dict(collect_sorted_tuples(usage_df.where("taken > 0"), "doc_id", "taken"))
        == expected_word_counts
    )


def test_handles_edge_case_rows(spark):
    docs_df = corpus(spark, [(*row, None) for row in edge_case_rows()], SOURCE_FIELD)
    mix = mix_sources(docs_df, {None: 1})
    usage_rows = mix.usage().collect()
    assert len(usage_rows) == len(edge_case_rows()) - 1
    assert all(
        row.taken == row.size and row.source_size == 30_110 for row in usage_rows
    )
    assert (
        sum(len(piece.text.split()) for piece in mix.texts(docs_df).collect()) == 30_110
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_has_zero_usage(spark, rows):
    usage_df = run_mix_sources(corpus(spark, rows, SOURCE_FIELD)).usage()
    assert collect_sorted_tuples(usage_df) == [(1, 0, 0, 0.0, 0, "a")] * len(rows)


def test_source_mix_query_meets_targets(spark, tables):
    usage = queries.source_mix(spark, tables).toPandas()
    sizes = {
        r["doc_id"]: len(r["text"].encode().split())
        for r in read_stored_rows(tables, "documents")
    }
    assert dict(zip(usage.doc_id, usage["size"])) == sizes
    assert (usage.taken <= 2 * usage["size"]).all()
    sources = usage.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "sum"}
    )
    assert ((sources.taken - sources.target).abs() <= 0.5).all()
    assert sources.target.sum() == pytest.approx(1.5 * sum(sizes.values()))
    target_per_weight = sources.target / ([3, 1, 2] * len(sources))[: len(sources)]
    assert target_per_weight[
        sources.target < 2 * sources["size"]
    ].min() == pytest.approx(target_per_weight.max())
