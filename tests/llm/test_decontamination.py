"""Tests for benchmark decontamination. The benchmark data is synthetic."""

import pyarrow as pa
import pytest

from spindlewatch.llm.decontamination import find_contamination
from spindlewatch.llm.window_sieve import WindowSieve
from tests.llm.corpora import corpus, edge_case_rows, random_text, table

FIELDS = "item_id long, question string, answer string"
ITEMS = [
    (10, "Which river flows through the old city?", "The Blue Señora"),
    (9, "flows through the old", None),
    (9, "flows through the old", ""),
    (None, "nameless item", "?!"),
]
FILLER = random_text(30_000, 4)
CASES = {
    "😀é — WHICH river,\nflows through... a town": (
        ["WHICH river,\nflows through"],
        4,
        ["10"],
    ),
    "river flows through the old city": (
        ["river flows through the old city"],
        6,
        ["10", "9"],
    ),
    "the blue señora, then the_blue Señora!": (
        ["the blue señora", "the_blue Señora"],
        6,
        ["10"],
    ),
    "the blue señoras bathe blue señora the blue seÑora": ([], 0, []),
    "ends with which river": ([], 0, []),
    "flows through begins this": ([], 0, []),
    f"{FILLER} Nameless item": (["Nameless item"], 2, [""]),
}


@pytest.mark.parametrize("automaton_text_bytes", [1 << 19, 40])
def test_match_spans_map_to_original_text(spark, automaton_text_bytes):
    docs = corpus(spark, [*enumerate(CASES), *edge_case_rows()]).coalesce(1)
    results = find_contamination(
        docs,
        table(spark, ITEMS, FIELDS),
        4,
        ("question", "answer"),
        automaton_text_bytes,
        ["text"],
    ).collect()
    assert len(results) == len(CASES) + len(edge_case_rows())
    for row in results:
        passages = [row.text[span.start : span.end] for span in row.spans]
        assert (passages, row.n_hit, row.item_ids) == CASES.get(row.text, ([], 0, []))


def test_handles_empty_tables(spark):
    empty_df = table(spark, [], "item_id long, text string")
    assert find_contamination(corpus(spark, [(1, "a b")]), empty_df).collect() == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(corpus(spark, []), empty_df).isEmpty()


def test_multiple_automata_do_not_fan_out_duplicate_rows(spark):
    row = (
        1,
        "which river flows through the old city, the blue señora, a nameless item",
    )
    docs = corpus(spark, [row, row])
    items = table(spark, ITEMS, FIELDS)
    unsharded, sharded = (
        find_contamination(docs, items, 4, ("question", "answer"), max_bytes).collect()
        for max_bytes in (1 << 19, 40)
    )
    assert (
        sharded == unsharded
        and [result.item_ids for result in unsharded] == [["", "10", "9"]] * 2
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    items = [random_text(n_words, n_words) for n_words in range(6, 80)]
    benchmark = table(spark, zip([*items, None, "?!"]), "text string")
    prefilter = WindowSieve.of(benchmark, 10, sum(map(len, items)))
    contaminated = [
        f"Before: {', '.join(words[start : start + 10])}. After"
        for words in map(str.split, items)
        for start in range(max(len(words) - 9, 1))
    ]
    assert (
        prefilter.passes(pa.array(contaminated)).all()
        and prefilter.passes(pa.array(items)).all()
    )
    assert (
        prefilter.passes(
            pa.array([random_text(500, seed) for seed in range(100, 600)])
        ).mean()
        < 0.01
    )
    assert not prefilter.passes(pa.array([None, ""], pa.string())).any()
