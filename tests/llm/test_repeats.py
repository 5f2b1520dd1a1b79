import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.queries import repeated_passages
from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.stretches import find_stretches
from sensorlake.llm.suffix_levels import SuffixLevels
from tests.llm.support import (
    create_df,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    """Compute the expected ``(doc_id, n_bytes, removed, kept)`` rows by counting every sliding window."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    expected = []
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                removal_mask[pos : pos + window] = b"\1" * window
        removed_spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        expected.append(
            (
                row[0],
                len(text),
                removed_spans,
                bytes(b for b, is_removed in zip(text, removal_mask) if not is_removed),
            )
        )
    return expected


def test_edge_cases_match_brute_force(spark):
    rows = make_edge_case_documents()
    assert_same_rows(
        remove_repeats(create_df(spark, rows)), brute_force_remove_repeats(rows, 200)
    )


def test_repeat_requires_full_window_within_one_document(spark):
    short_text = generate_text(60, 1)[:199]
    window_text = generate_text(60, 2)[:200]
    split_text = generate_text(80, 3)[:300]
    rows = make_documents(
        [
            f"1{short_text}2",
            f"3{short_text}4",
            f"5{window_text}6",
            f"7{window_text}8",
            split_text,
            split_text[:150],
            split_text[150:],
        ]
    )
    kept_by_id = dict(
        collect_rows(remove_repeats(create_df(spark, rows)), "doc_id", "kept")
    )
    assert kept_by_id == {doc_id: text.encode() for doc_id, text, _ in rows} | {
        2: b"56",
        3: b"78",
    }


def test_resharding_common_phrases_preserves_all_matches(spark):
    rng = random.Random(1)
    phrase = generate_text(20, 0)[:47]

    def generate_noise() -> str:
        return "".join(
            rng.choices("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=rng.randint(0, 40))
        )

    rows = make_documents(
        generate_noise() + phrase + generate_noise() for _ in range(70)
    )
    result_df = remove_repeats(
        create_df(spark, rows), window=48, batch_suffixes=7, shard_suffixes=60
    )
    assert_same_rows(result_df, brute_force_remove_repeats(rows, 48))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(create_df(spark, []))) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = brute_force_remove_repeats(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    assert_same_rows(
        repeated_passages(spark, sample_dir),
        [
            (i, n, n - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
            for i, n, spans, kept in expected
        ],
    )


@pytest.mark.parametrize("batch", [97, 3000])
def test_suffix_levels_merge_as_binary_counter_and_find_repeats_across_batches(batch):
    data = bytes(random.Random(batch).choices(b"\0a\xff", k=20_000))
    depth = 10
    positions = np.arange(len(data) - depth + 1)
    index = SuffixLevels(data, depth)
    for num_batches, start in enumerate(range(0, len(positions), batch), 1):
        index.add(positions[start : start + batch])
        assert sum(1 << rank for rank in index.levels) == num_batches
    window_counts = Counter(data[pos : pos + depth] for pos in positions)
    assert index.repeated[positions].tolist() == [
        window_counts[data[pos : pos + depth]] > 1 for pos in positions
    ]
    for level in index.levels.values():
        windows = [data[pos : pos + depth] for pos in level]
        assert windows == sorted(set(windows))


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 12))
def test_identical_windows_have_same_anchor(text, anchor_length):
    data = text.encode()
    anchor_by_window = {}
    covered_positions = []
    for anchor, start, stop, may_repeat in zip(
        *find_stretches(data, 12, anchor_length)
    ):
        windows = [data[pos : pos + 12] for pos in range(start, stop - 11)]
        covered_positions += range(start, stop - 11)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
    assert covered_positions == list(range(len(data) - 11))
