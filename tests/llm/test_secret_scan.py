"""Test secret scanning. All passwords, keys and tokens in this module are synthetic."""

from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spindlewatch.llm import guessing, queries
from spindlewatch.llm.secret_scan import build_attack_dictionary, scan_secrets
from tests.llm.corpora import corpus, edge_case_rows
from tests.support.frames import read_stored_rows

RANKS = {"password": 1, "dragon": 10, "summer": 20}
HEX = "0a1b2c3d4e5f6789" * 2


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("nogard", ["word"]),
        ("Summer1987", ["word", "date"]),
        ("24.12.1999", ["date"]),
        ("k9!k9!k9!k9!", ["repeat"]),
        ("zxcvbnm,./dragon", ["keyboard_walk", "word"]),
        ("dragonQ7#vL", ["word", "brute_force"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    _, segments = guessing.find_min_cost_segmentation(value, RANKS)
    assert [segment.pattern for segment in segments] == patterns
    assert "".join(value[segment.start : segment.end] for segment in segments) == value


@given(
    st.lists(
        st.sampled_from(["dragon", "1987", "0102", "asdf", "aa", "Z", "é#"]), max_size=5
    )
)
def test_segmentation_has_minimum_cost(parts):
    value = "".join(parts)
    matches = [*guessing.patterns(value, RANKS)]

    @cache
    def compute_min_cost(start):
        ends = range(start + 1, len(value) + 1)
        candidates = [
            (end, (end - start) * guessing.brute_force_cost(value)) for end in ends
        ]
        candidates += [
            (segment.end, segment.cost) for segment in matches if segment.start == start
        ]
        return min(
            (
                cost + guessing.SEGMENT_COST + compute_min_cost(end)
                for end, cost in candidates
            ),
            default=0,
        )

    expected = max(compute_min_cost(0) - guessing.SEGMENT_COST, 0)
    assert guessing.find_min_cost_segmentation(value, RANKS)[0] == pytest.approx(
        expected
    )


def test_detects_known_formats_and_strong_credentials_but_ignores_prose(spark):
    cases = {
        f'é😀 TOKEN\' = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "AKIAAAAABBBBCCCC AKIAAAAABBBBCCC": [("access", "AKIAAAAABBBBCCCC")],
        f"secret=abc {HEX[1:]} {HEX.upper()}": [],
        "apikey: xxxxxxxx": [("assign", "xxxxxxxx")],
        "my password is Tr4!q#8zW.": [("credential", "Tr4!q#8zW")],
        "passphrase => 'vq7 blorm Zx'": [("credential", "vq7 blorm Zx")],
        "db://ann:k8$Wq2!p@host/x --pwd 9fK#2pLq": [
            ("credential", "k8$Wq2!p"),
            ("credential", "9fK#2pLq"),
        ],
        "the password is required, pwd=qwertyuiop pwd: ************": [],
        "this token is extraordinarily long. " * 3: [],
    }
    docs_df = corpus(spark, enumerate(cases))
    for text, findings in scan_secrets(
        docs_df, build_attack_dictionary(docs_df), keep=["text"]
    ).collect():
        assert [
            (finding.kind, text[finding.start : finding.end]) for finding in findings
        ] == cases[text]


def test_handles_edge_case_rows_and_long_values(spark):
    docs_df = corpus(spark, [*edge_case_rows(), (1, "token=" + "Qz" * 10_000)])
    result = scan_secrets(docs_df, build_attack_dictionary(docs_df)).collect()
    assert len(result) == len(edge_case_rows()) + 1
    assert [
        (finding.end, finding.patterns) for row in result for finding in row.findings
    ] == [(20_006, ["repeat"])]
    assert scan_secrets(
        corpus(spark, []), build_attack_dictionary(corpus(spark, []))
    ).isEmpty()


def test_secret_spans_query_lists_and_hashes_spans(spark, tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(tables, "documents")
    }
    result = queries.secret_spans(spark, tables).collect()
    assert len(result) == len(texts) and any(row.n_hex for row in result)
    for row in result:
        base_spans = [
            span for span in row.spans.split(",") if span.startswith(("a", "h"))
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(base_spans)
        assert row.n_assign >= texts[row.doc_id].count("password=")


def test_secret_spans_query_starts_assignment_spans_at_key_name(spark, tmp_path):
    cases = {
        "password=abcdefgh": (1, 0, 0, "assign:0:17"),
        f'é😀 TOKEN\' = "{HEX}"': (1, 0, 1, "assign:3:45,hex:13:45"),
        "Api_Key: AKIAAAAABBBBCCCC": (1, 1, 0, "assign:0:25,access:9:25"),
        f"{HEX}apikey=xxxxxxxx": (1, 0, 1, "hex:0:33,assign:32:47"),
        "--pwd 9fK#2pLq secret=xxxxxxxx": (1, 0, 0, "credential:6:14,assign:15:30"),
        "--pwd token=9fKx2pLq#": (
            1,
            0,
            0,
            "assign:6:20,credential:6:21,credential:12:21",
        ),
        "token=xxxxxxx": (0, 0, 0, ""),
        "": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    docs_df = corpus(spark, enumerate(cases)).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, expected in zip(result, cases.values(), strict=True):
        assert (row.n_assign, row.n_access, row.n_hex, row.spans) == expected
        base_spans = [
            span
            for span in expected[-1].split(",")
            if not span.startswith("credential")
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
