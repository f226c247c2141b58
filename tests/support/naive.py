"""Naive reference implementations that process one window, file or status update at a time."""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import numpy as np

from spindlewatch.schemas import FEATURES, STATUS_COLUMNS
from spindlewatch.settings import DEFAULT_SPEC, WindowSpec
from tests.support.plain_mat import DECODE_ERRORS, reference_read_variables

# Placeholder for an unreadable file's error message, whose exact wording is unspecified.
ANY_ERROR = "unreadable"
FIXED_ERRORS = (None, "empty or unreadable signal", "too short to segment")


def features(window: np.ndarray, rate_hz: int = 12000) -> dict:
    if not np.isfinite(window).all():
        return {**dict.fromkeys(FEATURES), "peak_freq": 0.0}
    n = len(window)
    m2, m4 = (math.fsum((window - window.mean()) ** order) / n for order in (2, 4))
    power = np.abs(np.fft.fft(window)[: n // 2 + 1]) ** 2
    rms = math.hypot(*window) / math.sqrt(n)
    peak = max(map(abs, window.tolist()))
    kurtosis = m4 / m2**2 - 3 if len(set(window)) > 1 else None
    values = [
        math.fsum(window) / n,
        math.sqrt(m2),
        rms,
        peak,
        peak / (rms + 1e-10),
        kurtosis,
    ]
    return dict(
        zip(FEATURES, [*values, int(power.argmax()) * rate_hz / n, math.fsum(power)])
    )


def windows(signal: Sequence, spec: WindowSpec = DEFAULT_SPEC) -> list[dict]:
    remaining = np.array(signal, dtype=float)
    rows = []
    while len(remaining) >= spec.size:
        rows.append(
            {
                "window_index": len(rows),
                **features(remaining[: spec.size], spec.rate_hz),
            }
        )
        remaining = remaining[spec.stride :]
    return rows


def uploaded_windows(
    samples: Iterable[dict], spec: WindowSpec = DEFAULT_SPEC
) -> list[dict]:
    lookup = {
        (row["filename"], row["sample_index"]): row["amplitude"] for row in samples
    }
    rows = []
    for filename, start in lookup:
        keys = (
            [(filename, start + i) for i in range(spec.size)]
            if start % spec.stride == 0
            else []
        )
        if keys and all(key in lookup for key in keys):
            values = features(
                np.array([lookup[key] for key in keys], dtype=float), spec.rate_hz
            )
            rows.append(
                {"filename": filename, "window_index": start // spec.stride, **values}
            )
    return rows


def read_signal(content: bytes | None) -> Sequence | None:
    """Return a file's signal, or None if decoding fails or the selected variable is non-numeric."""
    try:
        variables = reference_read_variables(content)
    except DECODE_ERRORS:
        return None
    drive_end = [values for name, _, values in variables if "DE_time" in name]
    fallbacks = [
        values for name, shape, values in variables if all(shape) and name[:2] != "__"
    ]
    return [*drive_end, *fallbacks, []][0]


def recordings(raw_files: Iterable[dict]) -> dict[str, bytes | None]:
    return {
        row["path"]: row["content"] for row in raw_files if row["path"].endswith(".mat")
    }


def label(path: str, fault_pattern: str = "IR|OR|BALL|INNER|OUTER") -> str:
    filename = path.split("/")[-1].upper()
    return "fault" if re.match(f"(?!NORMAL).*({fault_pattern})", filename) else "normal"


def outcome(
    path: str, content: bytes | None, spec: WindowSpec = DEFAULT_SPEC
) -> tuple[dict, list]:
    """Return the ledger status fields and labelled windows for one file."""
    signal = read_signal(content)
    rows = [] if signal is None else windows(signal, spec)
    error = (
        ANY_ERROR
        if signal is None
        else FIXED_ERRORS[0 if rows else 2 if len(signal) else 1]
    )
    status = [
        label(path),
        spec.rate_hz,
        len(rows),
        0,
        "loaded" if rows else "failed",
        error,
    ]
    return dict(zip(STATUS_COLUMNS, status)), [
        {**row, "label": label(path)} for row in rows
    ]


def blur_error(row: dict) -> dict:
    return (
        row if row["load_error"] in FIXED_ERRORS else {**row, "load_error": ANY_ERROR}
    )


class Store:
    """In-memory store of ledger entries and windows, keyed by filename, without surrogate keys."""

    def __init__(
        self, ledger: Sequence[dict] = (), stored_windows: Iterable[dict] = ()
    ):
        filenames_by_id = {row["file_id"]: row["filename"] for row in ledger}
        self.entries = {row["filename"]: omit_keys(row, "file_id") for row in ledger}
        self.windows = defaultdict(list)
        for row in stored_windows:
            window = omit_keys(row, "window_id", "file_id", "created_at")
            self.windows[filenames_by_id[row["file_id"]]].append(window)

    def load(
        self,
        contents: Mapping[str, bytes | None],
        run_time: datetime,
        full_reload: bool = False,
        spec: WindowSpec = DEFAULT_SPEC,
    ) -> "Store":
        for path in sorted(contents):
            filename = path.split("/")[-1]
            if (
                full_reload
                or self.entries.get(filename, {}).get("load_status") != "loaded"
            ):
                status, rows = outcome(path, contents[path], spec)
                self._record(filename, status, run_time)
                self.windows[filename] = rows or self.windows[filename]
        return self

    def report(self, updates: Iterable[dict]) -> "Store":
        for update in sorted(
            updates, key=lambda row: (row["reported_at"], row["update_id"])
        ):
            if (
                None not in omit_keys(update, "load_error").values()
                and update["machine_condition"] in ("normal", "fault")
                and update["load_status"] in ("pending", "loaded", "failed")
            ):
                status = {name: update[name] for name in STATUS_COLUMNS}
                self._record(update["filename"], status, update["reported_at"])
        return self

    def ledger_rows(self) -> list[dict]:
        return [blur_error(entry) for entry in self.entries.values()]

    def ledger_with_totals(self) -> list[dict]:
        rows = []
        for entry in self.ledger_rows():
            energies = [
                row["spectral_energy"] for row in self.windows[entry["filename"]]
            ]
            non_null = [energy for energy in energies if energy is not None]
            total = sum(non_null) if non_null else None
            rows.append(
                {**entry, "stored_windows": len(energies), "stored_energy": total}
            )
        return rows

    def window_rows(self) -> list[dict]:
        return [
            {"filename": name, **row}
            for name, rows in self.windows.items()
            for row in rows
        ]

    def _record(self, filename: str, status: dict, timestamp: datetime) -> None:
        defaults = {"filename": filename, "created_at": timestamp, "loaded_at": None}
        success_fields = (
            {"loaded_at": timestamp} if status["load_status"] == "loaded" else {}
        )
        self.entries[filename] = {
            **self.entries.get(filename, defaults),
            **status,
            **success_fields,
        }


def forest_scores(nodes: Iterable[dict], rows: Iterable[dict]) -> list[float | None]:
    def average_path_length(n: int) -> float:
        return (
            n - 1 if n < 3 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def path_length(tree: dict, row: dict, slot: int = 1) -> float:
        node = tree[slot]
        if node["feature"] is None or node["split_value"] is None:
            return average_path_length(node["n_rows"])
        return 1 + path_length(
            tree, row, 2 * slot + (row[node["feature"]] > node["split_value"])
        )

    def score_row(row: dict) -> float | None:
        if any(row[name] is None for name in FEATURES):
            return None
        mean_length = sum(path_length(tree, row) for tree in trees.values()) / len(
            trees
        )
        return 2 ** (-mean_length / average_path_length(trees[0][1]["n_rows"]))

    trees = defaultdict(dict)
    for node in nodes:
        trees[node["tree_index"]][node["slot"]] = node
    return [score_row(row) for row in rows]


def pairwise_auc(rows: Sequence[dict]) -> float:
    """Return the fraction of scored (fault, normal) pairs in which the fault scores higher."""
    fault_scores, normal_scores = (
        np.sort(
            [
                row["score"]
                for row in rows
                if row["label"] == kind and row["score"] is not None
            ]
        )
        for kind in ("fault", "normal")
    )
    return np.searchsorted(normal_scores, fault_scores).sum() / (
        len(fault_scores) * len(normal_scores)
    )


def omit_keys(row: dict, *keys: str) -> dict:
    return {key: value for key, value in row.items() if key not in keys}
