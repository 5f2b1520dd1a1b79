"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic) and ``pages``
(page_id, url, html), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    try_divide,
    when,
)

from sensorlake.llm.corpus import read_table, to_valid_text
from sensorlake.llm.exact_dedup import find_exact_duplicates
from sensorlake.llm.extraction import extract_main_text
from sensorlake.llm.mixing import mix_sources, cyclic_weights
from sensorlake.llm.packing import SequenceLimits, pack_sequences
from sensorlake.llm.repeats import remove_repeats
from sensorlake.llm.secret_scan import DETECTORS, scan_for_secrets
from sensorlake.llm.simhash import find_near_duplicates
from sensorlake.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from sensorlake.llm.toxicity import learn_lexicon, score_toxicity
from sensorlake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from sensorlake.operators.lookup import join_lookup

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.3
TOKENIZER = "byte_bpe_50k.json"

# DuckDB equivalent of ``exact_copy_groups``.
EXACT_COPY_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW same_text AS (PARTITION BY normal)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document stats and a hash of the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir), window=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its template's junk rate."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, _is_junk(to_valid_text("html"))
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming radius 3)."""
    return find_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, radius=3
    ).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keep_id").alias("component_id"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the lexicon from ``learn_toxicity_lexicon`` and flag the holdout set."""
    return score_toxicity(
        read_table(spark, data_dir), learn_toxicity_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of plaintext findings, plus all spans, including encoded ones.

    A span covers the full match, so an assignment's span starts at the key name.
    """

    def format_findings(col_name: str) -> Column:
        def format_finding(finding: Column) -> Column:
            kind = concat(
                when(size(finding["layers"]) > 0, "encoded_").otherwise(""),
                finding["kind"],
            )
            return concat_ws(
                ":", kind, finding["start"] - finding["lead"], finding["end"]
            )

        return array_join(transform(col_name, format_finding), ",")

    def count_plaintext_findings(kind: str) -> Column:
        return size(F.filter("plain", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    return (
        scan_for_secrets(read_table(spark, data_dir))
        .withColumn(
            "plain", F.filter("findings", lambda finding: size(finding["layers"]) == 0)
        )
        .select(
            "doc_id",
            *(count_plaintext_findings(kind).alias(f"n_{kind}") for kind in DETECTORS),
            sha2(format_findings("plain"), 256).alias("base_sha256"),
            format_findings("findings").alias("spans"),
        )
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 2,048-token training sequences."""
    return build_sequence_layout(read_table(spark, data_dir))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, after normalizing whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``build_training_mix`` samples from each document."""
    return build_training_mix(read_table(spark, data_dir)).drop("doc_key")


def learn_toxicity_lexicon(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Learn a toxicity lexicon from the labelled documents, excluding the 25% holdout set."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return learn_lexicon(
        join_lookup(
            read_table(spark, data_dir).select("doc_id", "text"), doc_labels, ["doc_id"]
        )
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Sample 1.5x the corpus word count with cyclic source weights 3, 1, 2 and at most two epochs per source."""
    return mix_sources(docs, cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing the token ids with a checksum to avoid shuffling them."""
    limits = SequenceLimits(tokens=2048)
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), limits.longest_piece
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), limits
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _is_junk(html: Column) -> Column:
    """Check whether letters make up less than 60% of a page's visible text; null if there is none."""
    visible_text = regexp_replace(html, r"<[^<>]*+>", "")
    non_letter_count = regexp_count(visible_text, lit(r"[^\p{L}\p{M}\s]"))
    return try_divide(non_letter_count, length(replace(visible_text, lit(" ")))) > 0.4
