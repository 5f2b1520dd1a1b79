from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

import corpus_pipeline
from sensorlake.llm.corpus import document_key, read_table, replicate_documents
from sensorlake.llm.queries import toxicity_scores, build_training_mix
from sensorlake.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm import test_exact_dedup, test_simhash
from tests.llm.support import create_df, make_edge_case_documents
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    compute_expected_pieces,
    validate_sequence_lengths,
)
from tests.support.compare import assert_same_rows, collect_rows

DOCUMENT_COLUMNS = ("doc_id", "text", "source")


def count_kept_ids(dedup_rows: list[tuple]) -> Counter:
    return Counter(doc_id for doc_id, _, _, is_kept in dedup_rows if is_kept)


def count_mixed_ids(spark, rows: list[tuple]) -> Counter:
    copy_counts = collect_rows(
        build_training_mix(create_df(spark, rows)), "doc_id", "copies"
    )
    return Counter(doc_id for doc_id, copies in copy_counts for _ in range(copies))


@pytest.fixture
def corpus_dir(spark, sample_dir, tmp_path) -> str:
    """Write the sample corpus with added near-duplicates and return its directory."""
    docs_df = read_table(spark, sample_dir).select(*DOCUMENT_COLUMNS)
    near_duplicates_df = spark.createDataFrame(
        test_simhash.NEAR_DUPLICATES, docs_df.schema
    )
    docs_df.union(near_duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, sample_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, corpus_dir):
    documents = {
        row[0]: row
        for row in collect_rows(read_table(spark, corpus_dir), *DOCUMENT_COLUMNS)
    }
    non_toxic = [
        documents[i]
        for (i,) in collect_rows(
            toxicity_scores(spark, corpus_dir).filter("predicted = 0"), "doc_id"
        )
    ]
    exact_deduped = [
        documents[i]
        for i in count_kept_ids(test_exact_dedup.brute_force_dedup(non_toxic))
    ]
    near_deduped = [
        documents[i] for i in count_kept_ids(test_simhash.brute_force(exact_deduped))
    ]
    mixed = [documents[i] for i in count_mixed_ids(spark, near_deduped).elements()]
    assert (
        len(documents)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        < len(mixed)
    )

    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert_same_rows(
        collect_rows(packed_df, *PIECE_COLUMNS), compute_expected_pieces(mixed)
    )
    validate_sequence_lengths(packed_df)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_and_row_values_for_edge_cases(
    spark, sample_dir, name, rows
):
    expected_ids = {
        "toxicity": lambda: Counter(row[0] for row in rows),
        "exact_dedup": lambda: count_kept_ids(test_exact_dedup.brute_force_dedup(rows)),
        "simhash_near_dedup": lambda: count_kept_ids(test_simhash.brute_force(rows)),
        "source_mixing": lambda: count_mixed_ids(spark, rows),
    }[name]()
    # Simulate a large corpus whose per-document decisions exceed the broadcast limit.
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    docs_df = create_df(session, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](session, docs_df, sample_dir)
    actual = collect_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert set(actual) <= set(collect_rows(docs_df))
    assert Counter(row[0] for row in actual) == expected_ids


def test_dedup_preserves_map_columns_above_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    docs_df = create_df(
        session,
        [(1, "same", "a"), (1, "same", "a"), (2, "same", "a"), (3, "other", "b")],
    )
    deduped_df = corpus_pipeline.drop_exact_copies(
        session, docs_df.withColumn("tags", create_map(lit("s"), "source")), ""
    )
    assert_same_rows(deduped_df.select("doc_id", "tags.s"), [(1, "a"), (3, "b")])


def test_replication_spreads_skewed_key_across_partitions(spark):
    docs_df = spark.range(20_480).select(
        lit(1).alias("doc_id"), lit("same").alias("text")
    )
    replicated_df = replicate_documents(
        docs_df,
        docs_df.select(document_key().alias("doc_key"), lit(2).alias("copies")),
        "copies",
    )
    partition_sizes = [
        count
        for _, count in collect_rows(
            replicated_df.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(partition_sizes) == 40_960
    assert len(partition_sizes) > 1
