import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.packing import SequenceLimits, pack_best_fit, pack_sequences
from sensorlake.llm.queries import TOKENIZER, packed_sequences, build_sequence_layout
from sensorlake.llm.tokens import tokenize_and_split, resolve_tokenizer_path
from tests.llm.support import (
    create_df,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support.compare import assert_same_rows, collect_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def compute_expected_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end].tobytes()),
                )
            )
    return pieces


def validate_sequence_lengths(
    packed_df, limits: SequenceLimits = SequenceLimits()
) -> list[list[int]]:
    """Assert that offsets are contiguous and limits are respected, then return the piece lengths per sequence."""
    sequences = defaultdict(list)
    placements = collect_rows(
        packed_df.fillna(0, ["length"]), "sequence_id", "offset", "length"
    )
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert all(
            [sum(lengths), len(lengths), sum(n * n for n in lengths)] <= limits.capacity
        )
    return list(sequences.values())


BOUNDARY_LENGTH_DOCUMENTS = [
    (100 + n, " a" * num_tokens, "a")
    for n, num_tokens in enumerate([2046, 2047, 2048, 4095, 4096])
]
TOKENIZER_EDGE_CASES = [
    (200, "it's  we'LL\n\n \tx <|endoftext|> ²½ \u2028\u0085 \x1c\u0301  ", "a")
]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents() + BOUNDARY_LENGTH_DOCUMENTS + TOKENIZER_EDGE_CASES, []],
    ids=["odd", "empty"],
)
def test_packs_each_token_exactly_once_for_edge_cases(spark, rows):
    packed_df = build_sequence_layout(create_df(spark, rows))
    assert_same_rows(
        collect_rows(packed_df, *PIECE_COLUMNS), compute_expected_pieces(rows)
    )
    validate_sequence_lengths(packed_df)


def test_sample_data_packing_is_near_optimal(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    assert_same_rows(
        collect_rows(packed_df, *PIECE_COLUMNS),
        compute_expected_pieces(
            read_stored_rows(sample_dir, "documents", "doc_id", "text")
        ),
    )
    sequences = validate_sequence_lengths(packed_df)
    assert len(sequences) <= 1.005 * math.ceil(sum(map(sum, sequences)) / 2048)


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (TOKENIZER, " " * 1_100_000 + "x"),
        (TOKENIZER, "a" * 300_000),
        ("word_bpe_49k.json", "Another Kind"),
    ],
    ids=["endless space", "endless word", "not byte-level"],
)
def test_concatenated_pieces_match_tokenizer_output(spark, name, text):
    pieces_df = tokenize_and_split(
        create_df(spark, make_documents([text])),
        resolve_tokenizer_path(name),
        4096,
        end_id=7,
    )
    token_ids = np.frombuffer(
        b"".join(
            piece_ids
            for _, piece_ids in sorted(collect_rows(pieces_df, "piece", "ids"))
        ),
        "<u4",
    )
    assert token_ids.tolist() == [
        *Tokenizer.from_file(resolve_tokenizer_path(name))
        .encode(text, add_special_tokens=False)
        .ids,
        7,
    ]


def test_enforces_all_limits_across_batches(spark):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=100, documents=4, attention=3600)
    rows = [
        (rng.choice([None, 0, 1, 2, 30, 45, 60]), "stale", n % 5) for n in range(600)
    ]
    packed_df = pack_sequences(
        spark.createDataFrame(rows, "length long, offset string, n int"),
        limits,
        lot_size=100,
    )
    assert packed_df.columns == ["length", "n", "sequence_id", "offset"]
    assert_same_rows(
        collect_rows(packed_df, "length", "n"), [(length, n) for length, _, n in rows]
    )
    validate_sequence_lengths(packed_df, limits)


def test_weights_determine_best_fit_sequence():
    def get_last_piece_sequence(weights: tuple) -> int:
        return pack_best_fit(
            np.array([8, 3, 3, 1]), SequenceLimits(10, 3, weights=weights)
        )[0][-1]

    assert get_last_piece_sequence((1, 0, 0)) == 0
    assert get_last_piece_sequence((0, 1, 0)) == 1


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="at most 5"):
        pack_sequences(
            spark.createDataFrame([(6,)], "length int"),
            SequenceLimits(10, attention=30),
        )
