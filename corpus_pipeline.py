"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, whatever their names. Null text is treated as empty, rows
with null ids or sources are handled like any other, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.corpus import read_table, replicate_documents
from sensorlake.llm.exact_dedup import find_exact_duplicates
from sensorlake.llm.queries import (
    TOXICITY_THRESHOLD,
    build_sequence_layout,
    learn_toxicity_lexicon,
    build_training_mix,
)
from sensorlake.llm.simhash import find_near_duplicates
from sensorlake.llm.toxicity import toxicity
from sensorlake.session import build_session, new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``. Empty texts and duplicates are kept."""
    return docs.filter(
        toxicity(learn_toxicity_lexicon(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace differences and keeping the row with the smallest id."""
    return replicate_documents(docs, find_exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return replicate_documents(
        docs, find_near_duplicates(docs, shingle_words=3, radius=3), "kept"
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target mix: each document is dropped, kept once, or repeated twice with the same id."""
    return replicate_documents(docs, build_training_mix(docs), "copies")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Duplicates are packed separately."""
    return build_sequence_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
