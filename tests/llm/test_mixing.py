from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import array, col, get, lit

from sensorlake.llm.mixing import mix_sources, weights_by_name
from sensorlake.llm.queries import source_mix, build_training_mix
from tests.llm.support import (
    create_df,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, collect_rows


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                s: 2.0 * sizes[s]
                for s, target in targets.items()
                if target > 2 * sizes[s]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def assert_valid_mix(mix_df, rows: list[tuple]) -> None:
    source_sizes = Counter()
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes)
    actual = collect_rows(
        mix_df, "doc_id", "size", "source_size", "target", "source", "taken"
    )
    assert_same_rows(
        (row[:5] for row in actual),
        [(i, n, source_sizes[s], targets[s], s) for i, n, s in doc_sizes],
    )

    by_source = defaultdict(list)
    for _, size, _, _, source, sampled_size in actual:
        by_source[source].append((size, sampled_size))
    for source, documents in by_source.items():
        epochs = targets[source] // max(source_sizes[source], 1)
        assert all(
            sampled_size in (epochs * size, min(epochs + 1, 2) * size)
            for size, sampled_size in documents
        )
        assert (
            abs(sum(sampled_size for _, sampled_size in documents) - targets[source])
            <= max(documents)[0] / 2
        )


MULTI_SOURCE_DOCUMENTS = [
    (n, generate_text(n % 17, n), "hot" if n % 3 else f"s{n % 150}") for n in range(900)
]


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_documents(),
        [],
        make_documents([None, ""]),
        make_documents(["same row"]) * 40,
        MULTI_SOURCE_DOCUMENTS,
    ],
    ids=["odd", "empty", "no words", "one row repeated", "many sources"],
)
def test_mix_meets_targets_with_whole_epochs_and_documents(spark, rows):
    assert_valid_mix(build_training_mix(create_df(spark, rows)), rows)


def test_sample_data_mix_meets_targets(spark, sample_dir):
    assert_valid_mix(
        source_mix(spark, sample_dir),
        read_stored_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark):
    expected = collect_rows(
        build_training_mix(create_df(spark, MULTI_SOURCE_DOCUMENTS)), "doc_id", "taken"
    )
    assert_same_rows(
        collect_rows(
            build_training_mix(
                create_df(spark, MULTI_SOURCE_DOCUMENTS[::-1]).repartition(7)
            ),
            "doc_id",
            "taken",
        ),
        expected,
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = create_df(
        spark,
        [
            *make_documents(["word"] * 9000),
            (9000, "unwanted", "other"),
            (9001, "unwanted", None),
        ],
    )
    quality = get(array(lit(1.0), lit(4.0), lit(None)), (col("doc_id") % 3).cast("int"))
    mix_df = mix_sources(
        docs_df, weights_by_name({"web": 1}), budget_share=0.05, quality=quality
    )
    sampled_counts = Counter(
        (source, doc_id % 3)
        for doc_id, source in collect_rows(
            mix_df.filter("copies > 0"), "doc_id", "source"
        )
    )
    assert sampled_counts.keys() == {("web", 0), ("web", 1)}
    assert sampled_counts.total() == 450
    assert 3 < sampled_counts["web", 1] / sampled_counts["web", 0] < 5
