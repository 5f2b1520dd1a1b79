from statistics import mean

import pytest

from sensorlake.llm.minhash import MinHasher, fingerprint_documents
from tests.llm.support import create_df, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows


def jaccard(text_a: str, text_b: str) -> float:
    shingles_a, shingles_b = (
        set(zip(*(text.split()[offset:] for offset in range(5))))
        for text in (text_a, text_b)
    )
    return len(shingles_a & shingles_b) / len(shingles_a | shingles_b)


def estimate(hasher: MinHasher, text_a: str, text_b: str) -> float:
    return hasher.estimate(
        hasher.sketch(text_a.encode()), hasher.sketch(text_b.encode())
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_fingerprints_every_row_without_shuffle(spark, rows):
    result_df = fingerprint_documents(create_df(spark, rows))
    assert_same_rows(
        result_df,
        [
            (doc_id, MinHasher().sketch((text or "").encode()))
            for doc_id, text, _ in rows
        ],
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("bits", [1, 3, 4, 8])
@pytest.mark.parametrize("length", [12, 2000], ids=["mostly empty bins", "full bins"])
def test_jaccard_estimate_is_unbiased(bits, length):
    hasher, errors = MinHasher(bits=bits), []
    for seed in range(40):
        prefix = generate_text(length, seed)
        text_a = f"{prefix} {generate_text(length // 3, 100 + seed)}"
        text_b = f"{prefix} {generate_text(length // 3, 200 + seed)}"
        errors.append(estimate(hasher, text_a, text_b) - jaccard(text_a, text_b))
    assert abs(mean(errors)) < 0.025
    assert max(map(abs, errors)) < 0.2
    assert len(hasher.sketch(b"")) == 256 * bits // 8


def test_similarity_is_one_for_equivalent_texts_and_low_for_unrelated_texts():
    hasher = MinHasher()
    assert (
        estimate(hasher, "", " \n") == estimate(hasher, "Two  words", "two words") == 1
    )
    for length in (0, 1, 4, 6, 500):
        assert (
            max(
                estimate(
                    hasher, generate_text(length, n), generate_text(length + 1, 50 + n)
                )
                for n in range(30)
            )
            < 0.08
        )


def test_long_text_is_not_truncated():
    prefix = generate_text(20_000, 1)
    assert (
        0.2
        < estimate(
            MinHasher(),
            f"{prefix} {generate_text(20_000, 2)}",
            f"{prefix} {generate_text(20_000, 3)}",
        )
        < 0.45
    )


def test_similarity_is_null_for_null_fingerprint(spark):
    sketch = MinHasher().sketch(b"some text")
    pairs_df = spark.createDataFrame(
        [(sketch, sketch), (sketch, None)], "a binary, b binary"
    )
    assert collect_rows(pairs_df.select(MinHasher().likeness("a", "b"))) == [
        (1.0,),
        (None,),
    ]
