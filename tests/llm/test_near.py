import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm import queries
from fitloom.llm.common import joins
from fitloom.llm.dedup import near
from fitloom.llm.dedup.components import connected_components
from fitloom.llm.dedup.near import jaccard_join
from fitloom.llm.dedup.pruning import SimilarityConfig
from fitloom.llm.dedup.shingles import Shingles
from fitloom.runtime.workspace import scratch_space
from tests.llm.corpora import (
    to_multiset,
    by_id,
    documents,
    make_document_rows,
    edge_case_rows,
    generate_text,
    split_words,
)

COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "kept")


def reference_similarity_join(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=by_id)
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in (split_words(row[1]) for row in rows)
    ]
    labels, n_links = list(range(len(rows))), defaultdict(int)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (row[0], rows[label][0], labels.count(label), n_links[i], i == label)
        for i, (row, label) in enumerate(zip(rows, labels))
    )


def make_word_sequence(start: int, n_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


def test_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = [
        make_word_sequence(0, 90),
        make_word_sequence(10, 90),
        make_word_sequence(20, 90),
    ]
    below_threshold = [make_word_sequence(1000, 89), make_word_sequence(1010, 89)]
    same_shingles = [
        "a b c d e " * 3,
        "a b c d e " * 4,
        "a\nb  c d e " * 3,
        "one",
        " one",
        "one two",
    ]
    rows = edge_case_rows() + make_document_rows(
        at_threshold + below_threshold + same_shingles + [generate_text(9011, 39_000)]
    )
    result = to_multiset(jaccard_join(documents(spark, rows)), *COLUMNS)
    assert result == reference_similarity_join(rows)
    assert {(0, 0, 3, 1, True), (1, 0, 3, 2, False), (4, 4, 1, 0, True)} <= set(result)


def test_tiling_large_group_preserves_links(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(3)
    base_words = split_words(generate_text(3, 120))
    edits = [{rng.randrange(120) for _ in range(rng.randint(0, 3))} for _ in range(150)]
    texts = [
        " ".join("edit" if i in edit else w for i, w in enumerate(base_words))
        for edit in edits
    ]
    rows = make_document_rows(
        texts + [generate_text(seed, 50) for seed in range(100, 150)]
    )
    assert to_multiset(
        jaccard_join(documents(spark, rows), slice_size=16), *COLUMNS
    ) == reference_similarity_join(rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_clusters_are_unchanged_without_link_counts(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Two dense clusters bridged by one text, plus texts similar to both but below the threshold.
    clustered = [
        f"{make_word_sequence(start, 100)} end{n}"
        for start in (0, 16)
        for n in range(60)
    ]
    below_threshold = [
        f"{make_word_sequence(8, 84)} {generate_text(seed, 16)}" for seed in range(20)
    ]
    rows = edge_case_rows() + make_document_rows(
        [*clustered, *below_threshold, make_word_sequence(8, 100)]
    )
    expected = Counter(
        row[:3] + row[4:] for row in reference_similarity_join(rows).elements()
    )
    assert (0, 0, 121, True) in expected
    clusters_df = jaccard_join(documents(spark, rows), slice_size=16, count_links=False)
    assert to_multiset(clusters_df.drop("row_key"), "*") == expected


def test_clustering_large_group_uses_bounded_tiles_per_text(spark, monkeypatch):
    tile_row_counts = []
    original_links = near._SimilaritySearch._links

    def instrumented_links(search, tiles):
        tile_row_counts.append(tiles.count())
        return original_links(search, tiles)

    monkeypatch.setattr(near._SimilaritySearch, "_links", instrumented_links)
    rows = make_document_rows(
        f"{make_word_sequence(0, 60)} end{n}" for n in range(3000)
    )
    clusters_df = jaccard_join(documents(spark, rows), slice_size=32, count_links=False)
    assert to_multiset(clusters_df, "class_id", "class_size") == {(0, 3000): 3000}
    assert sum(tile_row_counts) < 3 * SimilarityConfig().bands * len(rows)


@pytest.mark.parametrize(("shift", "survives"), [(10, True), (45, False)])
def test_pruning_keeps_similar_pairs_and_drops_dissimilar_pairs(shift, survives):
    config = SimilarityConfig()
    texts = [
        make_word_sequence(1000 * pair + offset, 90)
        for pair in range(2000)
        for offset in (0, shift)
    ]
    _, signatures = Shingles.of(pa.array(texts), 5).sketch(config.n_values, config.seed)
    pairs = np.arange(len(texts)).reshape(-1, 2).T
    jaccard_estimates = (signatures[pairs[0]] == signatures[pairs[1]]).mean(axis=1)
    expected = (90 - shift) / (90 + shift)
    assert jaccard_estimates.mean() == pytest.approx(expected, abs=0.01)
    binomial_variance = expected * (1 - expected) / config.n_values
    assert jaccard_estimates.var() == pytest.approx(binomial_variance, rel=0.15)
    assert config.prune(signatures, pairs).shape[1] == 2000 * survives


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(5).sample(range(1000), 60)
    chains = [nodes[:45], nodes[45:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    with scratch_space(spark, "test") as scratch:
        roots = to_multiset(
            connected_components(spark.createDataFrame(edges), scratch), "node", "root"
        )
    assert roots == Counter(
        (n, min(chain)) for chain in chains for n in chain if n != min(chain)
    )


def test_connected_components_with_hub_cycles_self_loops_and_duplicate_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    hub_edges = [(99, spoke) for spoke in range(10, 60)]
    edges = [
        *hub_edges,
        *hub_edges[:5],
        (10, 11),
        (59, 100),
        *combinations(range(200, 206), 2),
        (300, 300),
    ]
    with scratch_space(spark, "test") as scratch:
        roots = to_multiset(
            connected_components(spark.createDataFrame(edges), scratch), "node", "root"
        )
    members = {10: [*range(11, 60), 99, 100], 200: range(201, 206)}
    assert roots == Counter(
        (node, root) for root, nodes in members.items() for node in nodes
    )


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_query_on_sample_data(spark, sample_dir, sample_rows):
    assert to_multiset(
        queries.near_duplicates(spark, sample_dir), "*"
    ) == reference_similarity_join(sample_rows)
