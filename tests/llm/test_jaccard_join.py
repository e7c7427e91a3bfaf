"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from repeatscan.llm import ragged
from repeatscan.llm.jaccard_join import JaccardJoin
from repeatscan.llm.queries import near_duplicate_groups
from repeatscan.llm.signature_forest import SignatureForest
from repeatscan.llm.signature_tree import SignatureTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_in_id_order,
    generate_random_sequences,
    generate_prose,
    read_rows,
)
from tests.support import collect_tuples


def brute_force(texts, shingle_words, threshold_percent):
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_words]) for start in starts}
        )
    labels = np.arange(len(shingle_sets))
    link_counts = [0] * len(shingle_sets)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            labels.tolist(),
            link_counts,
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = generate_prose(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def hard_texts():
    """Return texts that stress near-duplicate detection.

    Includes clusters near the similarity threshold, a long chain of successive edits,
    truncated copies, texts sharing a passage and very short texts.
    """
    rng = random.Random(0)
    texts = generate_random_sequences(["a ", "A\t", "b\n", "é ", "É "], 150, 9)
    for cluster_size, num_words in [
        (250, 120),
        (30, 40),
        (10, 900),
        *[(2, 15 * n) for n in range(1, 30)],
    ]:
        base = generate_prose(rng, num_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + num_words // 40))
            for _ in range(cluster_size)
        ]
    texts += [" ".join(base.split()[start:]) for start in range(0, 400, 9)]
    passage, chain_text = generate_prose(rng, 60), generate_prose(rng, 150)
    texts += [f"{generate_prose(rng, rng.randint(0, 30))} {passage}" for _ in range(80)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(60)]
    rng.shuffle(texts)
    return EDGE_CASE_TEXTS + texts + [EDGE_CASE_TEXTS[-1] + " more"]


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = [doc["text"] for doc in read_rows(sample_dir, "documents")]
    expected = [row[:3] for row in brute_force(texts, 3, 90)]
    assert sorted(collect_tuples(near_duplicate_groups(spark, sample_dir))) == expected


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 90),
        JaccardJoin(3, 90, tree_weight=8000),
        JaccardJoin(5, 80, tree_weight=8000),
        JaccardJoin(5, 80, count_links=True, tree_weight=8000),
        JaccardJoin(1, 50, count_links=True, tree_weight=30_000),
        JaccardJoin(2, 100, count_links=True),
    ],
    ids=str,
)
def test_groups_match_brute_force_regardless_of_tree_partitioning(
    spark, hard_texts, join
):
    expected = brute_force(hard_texts, join.shingle_words, join.percent)
    actual = sorted(collect_tuples(join.groups(documents(spark, hard_texts))))
    assert actual == [row[: 3 + join.count_links] for row in expected]


@pytest.mark.parametrize("most_edits", [1, 12])
def test_prunes_tree_visits_for_large_cluster(spark, monkeypatch, most_edits):
    visit_counts = []
    original_traverse = SignatureForest._traverse

    def traverse_spy(self, trees, visits_df):
        visit_counts.append(visits_df.count())
        return original_traverse(self, trees, visits_df)

    monkeypatch.setattr(SignatureForest, "_traverse", traverse_spy)
    rng = random.Random(0)
    texts = [template := generate_prose(rng, 200)]
    for i in range(3000):
        words = template.split()
        for pos in rng.sample(range(200), rng.randint(1, most_edits)):
            words[pos] = f"edit{i}"
        texts.append(" ".join(words))
    groups_df = JaccardJoin(tree_weight=30_000).groups(documents(spark, texts))
    assert [
        component_id == 0
        for component_id in collect_in_id_order(groups_df, "component_id")
    ] == [brute_force([template, text], 5, 80)[1][2] == 0 for text in texts]
    assert sum(visit_counts) <= 1.1 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (None, "a b"),
        (3, None),
        (3, None),
        (4, ""),
    ]
    docs = spark.createDataFrame(
        [*rows, (2, "a b c d e f g")], "doc_id long, text string"
    )
    groups_df = JaccardJoin(count_links=True).groups(docs)
    assert sorted(collect_tuples(groups_df)) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
    ]
    assert sorted(collect_tuples(JaccardJoin().deduplicate(docs))) == [
        (1, "a b"),
        (3, None),
        (4, ""),
    ]


def test_bitmap_filter_prunes_unrelated_sets():
    sets = np.repeat(
        np.random.default_rng(0).integers(-(2**62), 2**62, (500, 40)), 2, axis=0
    )
    tree = SignatureTree(sets.ravel(), ragged.lengths_to_offsets(np.full(1000, 40)), 80)
    pair_counts = []

    def accept_all_pairs(left, *_):
        pair_counts.append(len(left))
        return np.ones(len(left), bool)

    pairs = [
        (leaf, *candidates) for leaf, candidates in tree.candidates(accept_all_pairs)
    ]
    assert sorted(pairs) == [(leaf, leaf + 1) for leaf in range(0, 1000, 2)]
    assert sum(pair_counts) < 0.1 * 1000 * 999 / 2
