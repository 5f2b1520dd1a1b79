"""Tests for toxicity scoring. The toxic terms and their obfuscated variants are synthetic test data."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.llm.queries import toxicity_scores
from sensorlake.llm.toxicity import TermMatcher, learn_lexicon, score_toxicity
from tests.llm.support import (
    create_df,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

TERMS = ["idiot", "loser", "trash", "shut up", "moron*", "ass"]
EXAMPLES_SCHEMA = "text string, toxic int"


def find_matched_terms(text: str) -> list[str]:
    return [TERMS[term_index] for term_index, _ in TermMatcher(TERMS).densities(text)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t", ["idiot"]),
        ("іdіοt", ["idiot"]),
        ("ｉｄｉｏｔ", ["idiot"]),
        ("id\u200biot", ["idiot"]),
        ("!!id!ot$$$", ["idiot"]),
        ("10$3r, 7r@5h", ["loser", "trash"]),
        ("what an a$$", ["ass"]),
        ("shut\n  up", ["shut up"]),
        ("moronic", ["moron*"]),
        ("an oxymoron, closer, idiotic class 455", []),
        ("the trash can, take out the trash", []),
        ("idiot-proof trash can't", []),
        ("trash trash can loser", ["trash", "loser"]),
        ("trash candy", ["trash"]),
        ("You are trash. Can you go?", ["trash"]),
        ("Idiot! Proof is not needed", ["idiot"]),
        ("it was shut, up there", []),
        ("İDİOT l\u0336o\u0336s\u0336e\u0336r\u0336", ["idiot", "loser"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, expected):
    assert find_matched_terms(text) == expected


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    texts = [
        "idiot idiot",
        "idiot",
        "loser",
        f"{generate_text(3000, 1)} idiot",
        generate_text(10, 1),
    ]
    scores_df = score_toxicity(
        create_df(spark, make_documents(texts)), {"idiot": 2.0, "loser": 0.5}
    )
    scores = [score for _, score in sorted(collect_rows(scores_df))]
    assert 1 > scores[0] > scores[1] > scores[2] > 0.3 > scores[3] > scores[4] > 0
    assert "Exchange" not in get_physical_plan(scores_df)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("lexicon", [{}, {"idiot": 1.0, "?": 1.0}])
def test_edge_case_rows_without_matches_get_baseline_score(spark, rows, lexicon):
    actual = collect_rows(
        score_toxicity(create_df(spark, rows), lexicon, exceptions=[])
    )
    assert_same_rows(
        [(doc_id, round(score, 2)) for doc_id, score in actual],
        [(row[0], 0.02) for row in rows],
    )


def test_learn_lexicon_identifies_toxic_terms(spark):
    rng = random.Random(1)
    common_words = generate_text(300, 1).split()
    toxic_terms = ["zuxq", "qyzz", "xqej"]
    clean_rows = [(" ".join(rng.choices(common_words, k=40)), 0) for _ in range(400)]
    toxic_rows = [
        (" ".join(rng.choices(common_words, k=40) + rng.choices(toxic_terms, k=2)), 1)
        for _ in range(60)
    ]
    duplicate_rows = [(f"{generate_text(40, 2)} zuxq qyzz", 1)] * 30
    rows = [
        *clean_rows,
        *toxic_rows,
        *duplicate_rows,
        (None, 1),
        ("", 0),
        ("zuxq", None),
    ]
    lexicon = learn_lexicon(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), max_fit_rows=400
    )
    assert {term for term, weight in lexicon.items() if weight > 0.1} == set(
        toxic_terms
    )


def make_toxicity_examples() -> list[tuple[str, int]]:
    rng = random.Random(1)
    common_words = generate_text(300, 1).split()
    clean_rows = [(" ".join(rng.choices(common_words, k=40)), 0) for _ in range(400)]
    return clean_rows + [
        (" ".join([*rng.choices(common_words, k=40), toxic_term]), 1)
        for toxic_term in ["zuxq", "qyzz"] * 20
    ]


def test_duplicates_of_long_toxic_text_count_once(spark):
    long_example = (f"{generate_text(2500, 2)} zuxq", 1)
    baseline_lexicon, lexicon_with_duplicates = (
        learn_lexicon(
            spark.createDataFrame(
                make_toxicity_examples() + [long_example] * n, EXAMPLES_SCHEMA
            )
        )
        for n in (1, 150)
    )
    assert lexicon_with_duplicates == baseline_lexicon
    assert {
        term for term, weight in lexicon_with_duplicates.items() if weight > 0.1
    } == {"zuxq", "qyzz"}


def test_near_duplicates_of_long_toxic_text_do_not_displace_toxic_terms(spark):
    near_duplicates = [(f"{generate_text(2500, 2)} zuxq {n}", 1) for n in range(150)]
    lexicon = learn_lexicon(
        spark.createDataFrame(
            make_toxicity_examples() + near_duplicates, EXAMPLES_SCHEMA
        )
    )
    assert {term for term, weight in lexicon.items() if weight > 1} == {"zuxq", "qyzz"}


def test_lexicon_includes_every_predictive_term(spark):
    toxic_terms = set(generate_text(2500, 3).split())
    toxic_rows = [
        (f"{prefix} {term}", 1) for term in toxic_terms for prefix in ("so", "oh")
    ]
    clean_rows = [(f"so oh {n}", 0) for n in range(5000)]
    assert toxic_terms <= set(
        learn_lexicon(spark.createDataFrame(toxic_rows + clean_rows, EXAMPLES_SCHEMA))
    )


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1], [None]])
def test_lexicon_is_empty_without_both_classes(spark, labels):
    assert (
        learn_lexicon(
            spark.createDataFrame(
                [("some text", label) for label in labels], EXAMPLES_SCHEMA
            )
        )
        == {}
    )


def test_held_out_precision_and_recall_are_high(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out_predictions = dict(
        collect_rows(
            toxicity_scores(spark, data_dir).filter("held_out"), "doc_id", "predicted"
        )
    )
    flagged_ids = {doc_id for doc_id in labels if held_out_predictions.get(doc_id)}
    toxic_ids = {
        doc_id for doc_id in labels if labels[doc_id] and doc_id in held_out_predictions
    }
    assert len(flagged_ids & toxic_ids) > 0.95 * len(flagged_ids)

    # Exclude the few toxic-labelled texts whose toxic terms were all overwritten by noise: no lexicon can detect them.
    texts = read_stored_rows(data_dir, "documents", "doc_id", "text")
    words_by_id = {
        doc_id: set(re.findall(r"\w+", text.lower()))
        for doc_id, text in texts
        if doc_id in labels
    }
    doc_freq = Counter(word for words in words_by_id.values() for word in words)
    toxic_doc_freq = Counter(
        word
        for doc_id, words in words_by_id.items()
        if labels[doc_id]
        for word in words
    )
    toxic_terms = {
        word
        for word, count in toxic_doc_freq.items()
        if count >= max(5, 0.8 * doc_freq[word])
    }
    detectable_ids = {
        doc_id for doc_id in toxic_ids if words_by_id[doc_id] & toxic_terms
    }
    assert len(detectable_ids) > 0.9 * len(toxic_ids)
    assert len(flagged_ids & detectable_ids) > 0.95 * len(detectable_ids)


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    scores = collect_rows(toxicity_scores(spark, sample_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    flipped_labels = [
        {"doc_id": doc_id, "toxic": toxic ^ (doc_id in held_out_ids)}
        for doc_id, toxic in read_stored_rows(sample_dir, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
