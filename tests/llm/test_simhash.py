"""Tests for SimHash fingerprints and connected components against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from saldera.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_hamming_edges,
    find_near_duplicates,
)
from saldera.session import create_small_dataframe
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    collect_results,
)
from tests.support import measuring


def make_duplicate_docs_df(spark, count):
    """Build synthetic documents where each document with an odd ID duplicates the previous one."""
    return spark.range(count).selectExpr(
        "id AS doc_id", "concat('note ', id DIV 2) AS text"
    )


def test_fingerprints_match_reference_simhash():
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "One",
        "a B",
        "tied bits are zero",
        generate_text(Random(1), 40_000),
        "a " * 70_000,
    ]
    assert [fingerprint((text or "").encode(), 3) % 2**64 for text in texts] == list(
        map(plain.simhash, texts)
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_edges_are_within_radius_and_components_match_brute_force(spark, radius):
    rng = Random(radius)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    components = {value: frozenset({value}) for value in fingerprints}
    for edge in build_hamming_edges(
        create_small_dataframe(spark, signed_rows, "fingerprint bigint"), radius
    ).collect():
        src, dst = (vertex % 2**64 for vertex in edge)
        assert (src ^ dst).bit_count() <= radius
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    assert set(components.values()) == set(
        map(frozenset, plain.find_hamming_components(set(fingerprints), radius))
    )


def test_component_id_is_min_doc_id_in_connected_component(spark):
    rng, texts = Random(5), []
    for _ in range(4):
        words = generate_text(rng, 900).split()
        for _ in range(25):
            words[rng.randrange(900)] = "edit"
            texts += [" ".join(words)] * rng.choice([1, 1, 5])
    docs = [
        *zip(rng.sample(range(-99, 800), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
    ]
    doc_fingerprints = [(doc_id, plain.simhash(text)) for doc_id, text in docs]
    component_ids = {}
    for component in plain.find_hamming_components(
        {value for _, value in doc_fingerprints}, 3
    ):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    actual = collect_results(
        find_near_duplicates(make_docs_df(spark, docs)), "doc_id", "component_id"
    )
    assert actual == Counter(
        (doc_id, component_ids[value]) for doc_id, value in doc_fingerprints
    )
    assert len(set(component_ids.values())) < len(component_ids) / 2


def test_dedup_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text = generate_text(Random(6), 50)
    docs_df = make_docs_df(
        spark, [(7, text), (3, text.upper()), (None, text), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_results(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (3, 900, 903, 904, 905, 905, None)
    )


@pytest.mark.parametrize(
    "rows_repeat", [False, True], ids=["distinct_rows", "repeated_rows"]
)
def test_deduplicating_large_corpus_does_not_collect_to_driver(spark, rows_repeat):
    docs_df = make_duplicate_docs_df(spark, 240_000)
    with measuring(spark, "resultSize") as result_sizes:
        deduped_df = drop_near_duplicates(
            docs_df.union(docs_df) if rows_repeat else docs_df, radius=0
        )
        counts = deduped_df.agg(
            F.count("*"),
            F.count_distinct("doc_id"),
            F.count_if(F.col("doc_id") % 2 == 1),
        ).first()
    assert tuple(counts) == (120_000, 120_000, 0) and max(result_sizes) < 300_000


def test_labelling_large_corpus_does_not_collect_to_driver(spark):
    with measuring(spark, "resultSize") as result_sizes:
        components_df = find_near_duplicates(
            make_duplicate_docs_df(spark, 240_000), radius=0
        )
        counts = components_df.agg(
            F.count("*"), F.count_if(F.expr("component_id = doc_id - doc_id % 2"))
        ).first()
    assert tuple(counts) == (240_000, 240_000) and max(result_sizes) < 300_000
