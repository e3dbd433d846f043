from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from sparehouse.llm.components import EDGE_SCHEMA, connected_components
from sparehouse.llm.simhash import (
    bucket_masks,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sparehouse.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    create_documents_df,
    sort_rows,
    lower_ascii,
    random_words,
    rows_of,
    seniority,
    split_words,
    with_clashing_columns,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def compute_reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def groups_by_brute_force(fingerprints, radius):
    groups = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and groups[
            left
        ] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def flipped(rng, value, num_bits):
    return to_signed_int64(
        value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    originals = [random_words(rng, rng.randrange(300, 900)) for _ in range(12)] + [
        random_words(rng, 40_000)
    ]
    texts = originals + [
        apply_random_edits(rng, rng.choice(originals[:12]), rng.randrange(4))
        for _ in range(80)
    ]
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)] + [
        (500, "ONE"),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_fingerprints_and_groups_match_brute_force(spark, documents):
    fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in documents
    ]
    groups = groups_by_brute_force([fp for _, fp in fingerprints], 4)
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints
                    if other_fp in groups[fp]
                ),
                key=seniority,
            ),
        )
        for doc_id, fp in fingerprints
    ]
    assert max(map(len, groups.values())) > 2
    docs_df = with_clashing_columns(
        create_documents_df(spark, documents), "fingerprint", "root"
    )
    assert rows_of(
        find_near_duplicate_groups(docs_df), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows_of(deduped_df, "doc_id") == sort_rows(
        {min(groups[fp]): (component_id,) for _, fp, component_id in expected}.values()
    )


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(4, 1024), (4, 100), (4, 5), (0, 5), (9, 20)]
)
def test_components_match_brute_force_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = [0, -1, *(to_signed_int64(rng.getrandbits(64)) for _ in range(60))]
    while len(fingerprints) < 600:
        fingerprints.append(
            flipped(rng, rng.choice(fingerprints), rng.randrange(1, radius + 3))
        )
    distinct_df = literal_frame(
        spark, [(fp,) for fp in set(fingerprints)], "fingerprint long"
    )
    roots_df = connected_components(
        link_similar_fingerprints(distinct_df, radius, tile_size)
    )
    groups = groups_by_brute_force(fingerprints, radius)
    assert rows_of(roots_df, "node", "root") == sort_rows(
        (fp, min(group)) for fp, group in groups.items() if fp != min(group)
    )


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**11])
def test_similar_fingerprints_share_a_bucket_at_every_corpus_size(count):
    rng = random.Random(count)
    masks = bucket_masks(count, 4, 8192)
    assert all(count <= 8192 * 2 ** ((mask % 2**64).bit_count() + 1) for mask in masks)
    for differing_bits in (flipped(rng, 0, 4) for _ in range(2000)):
        assert any(differing_bits & mask == 0 for mask in masks)


def test_long_chain_across_partitions_forms_one_component(spark):
    nodes = random.Random(1).sample(range(3000), 3000)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges_df = literal_frame(
        session, [(max(pair), min(pair)) for pair in pairwise(nodes)], EDGE_SCHEMA
    )
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 3000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
