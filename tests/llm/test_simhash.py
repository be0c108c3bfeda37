"""Tests for SimHash fingerprints and grouping against a brute-force pairwise reference."""

import re
from random import Random

import pytest
import xxhash

from platetrace.llm import queries, simhash
from tests.comparison import collect_sorted
from tests.llm import corpora


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_pairwise_reference(spark, odd_corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in corpora.texts_by_id(odd_corpus).items()
    }
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = reference_connected_components(fingerprints, edges)

    actual = collect_sorted(queries.simhash_groups(spark, odd_corpus))

    assert actual == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    )
    assert len(set(components.values())) < len(components)


def test_fingerprint_includes_shingles_beyond_one_hash_batch(spark):
    text = corpora.random_text(50_010, seed=1)

    (actual,) = (
        corpora.make_documents_df(spark, [text])
        .select(simhash.fingerprint("text"))
        .first()
    )

    assert actual % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(3, 2048), (3, 16), (1, 4), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, max_bucket
):
    rng = Random(1)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    for centre in sorted(fingerprints)[::50]:
        noisy_bits = [63, *rng.sample(range(63), 17)]
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(noisy_bits, 5))
            for _ in range(150)
        }
        fingerprints |= {centre ^ 1 << bit for bit in noisy_bits}
    fingerprints = [value - 2**63 for value in fingerprints]
    reference_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a, b) <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )

    edges = collect_sorted(
        simhash.link_fingerprints(fingerprints_df, max_distance, max_bucket)
    )

    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text, other_text, null_id_text = (
        corpora.random_text(3000, seed) for seed in range(3)
    )
    texts = [
        base_text,
        f"{base_text} more",
        base_text.upper(),
        other_text,
        other_text,
        None,
        " ",
        null_id_text,
        null_id_text,
    ]
    docs_df = corpora.make_documents_df(
        spark, texts, ids=[5, 3, None, 8, 8, 2, 1, None, None]
    )

    deduplicated_df = simhash.drop_near_duplicates(
        corpora.with_colliding_columns(docs_df)
    )

    expected = [
        (None, null_id_text),
        (1, " "),
        (3, f"{base_text} more"),
        (8, other_text),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected
    corpora.assert_colliding_columns_preserved(deduplicated_df)
