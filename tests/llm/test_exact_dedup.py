import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import left, lit

from sensorlake.llm.exact_dedup import find_exact_duplicates
from sensorlake.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups
from tests.llm.support import create_df, make_documents, make_edge_case_documents
from tests.support.compare import assert_same_rows, collect_rows, run_sql

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def build_expected_dedup_rows(groups) -> list[tuple]:
    """Build the expected ``DEDUP_COLUMNS`` row for each document ID in each duplicate group."""
    sorted_groups = (
        sorted(ids, key=lambda doc_id: (doc_id is None, doc_id)) for ids in groups
    )
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in sorted_groups
        for index, doc_id in enumerate(ids)
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return build_expected_dedup_rows(groups.values())


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        collect_rows(find_exact_duplicates(create_df(spark, rows)), *DEDUP_COLUMNS),
        brute_force_dedup(rows),
    )


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_groups_are_independent_of_fan_in_and_partitioning(spark, fan_in):
    text_variants = [
        "a b",
        "a  b",
        "a\t\r\nb",
        "a \x0bb",
        " a b",
        "a b\n",
        "a b ",
        "A b",
        "a\u00a0b",
    ]
    rows = make_documents(
        [*(f"text {n % 40}" for n in range(100)), *["hot"] * 80, *text_variants]
    )
    result_df = find_exact_duplicates(
        create_df(spark, rows).repartition(11), fan_in=fan_in
    )
    assert_same_rows(collect_rows(result_df, *DEDUP_COLUMNS), brute_force_dedup(rows))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = make_documents(["aa", "ab", "aa", "abc", "b"])
    result_df = find_exact_duplicates(
        create_df(spark, rows), digest=lambda text: left(text, lit(1))
    )
    assert_same_rows(collect_rows(result_df, *DEDUP_COLUMNS), brute_force_dedup(rows))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copy_groups(spark, sample_dir),
        run_sql(sample_dir, EXACT_COPY_GROUPS_SQL)[1],
    )
