import random
import re
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from sensorlake.llm.components import EDGE_SCHEMA, connected_components
from sensorlake.llm.queries import near_copy_components
from sensorlake.llm.simhash import link_similar_fingerprints, find_near_duplicates
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    read_stored_rows,
    generate_text,
)
from tests.llm.test_exact_dedup import DEDUP_COLUMNS, build_expected_dedup_rows
from tests.support.compare import assert_same_rows, collect_rows


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hash_bits)))
            for column in zip(*hash_bits)
        ),
        2,
    )


def find_component_roots(edges) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if src not in components.get(dst, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def find_close_pairs(fingerprints, radius: int = 3) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    roots = find_component_roots(find_close_pairs(fingerprints))
    groups = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints):
        groups[roots.get(fingerprint, fingerprint)].append(row[0])
    return build_expected_dedup_rows(groups.values())


NEAR_DUPLICATES = [
    (100_000 + n, f"{generate_text(900, 3)} {generate_text(2, n)}", "a")
    for n in range(12)
]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents() + NEAR_DUPLICATES, []], ids=["odd", "empty"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_same_rows(
        collect_rows(find_near_duplicates(create_df(spark, rows)), *DEDUP_COLUMNS),
        brute_force(rows),
    )


@pytest.mark.parametrize(
    ("segments", "radius"), [(1, 3), (3, 3), (5, 2), (12, 3), (2, 0), (4, 6)]
)
def test_tile_pruning_preserves_connected_components(spark, segments, radius):
    rng = random.Random(segments)
    unsigned = [0, 7, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(40):
        unsigned.append(rng.getrandbits(64))
        for _ in range(8):
            unsigned.append(
                unsigned[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    signed = {(value + 2**63) % 2**64 - 2**63 for value in unsigned}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    edges = collect_rows(
        link_similar_fingerprints(
            fingerprints_df, radius, tile_size=4, segments=segments
        )
    )
    assert find_component_roots(edges) == find_component_roots(
        find_close_pairs(signed, radius)
    )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(2).sample(range(-200, 200), 120)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(500, 800)),
        (2000, 2001),
        (2001, 2000),
        (7000, 7000),
    ]
    assert dict(
        collect_rows(connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)))
    ) == find_component_roots(edges)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    keep_ids = {doc_id: keep_id for doc_id, keep_id, *_ in brute_force(rows)}
    expected = [
        (doc_id, f"{compute_reference_simhash(text):016x}", keep_ids[doc_id])
        for doc_id, text in rows
    ]
    assert_same_rows(near_copy_components(spark, sample_dir), expected)
