import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dealmill.llm import near_duplicates
from dealmill.llm.near_duplicates import (
    MinMaxHasher,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dealmill.llm.queries import near_dedup
from tests.compare import to_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    word,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if 4 * len(left) <= 5 * len(right) and 4 * len(right) <= 5 * len(left):
            intersection_size = len(left & right)
            if 100 * intersection_size >= 80 * (
                len(left) + len(right) - intersection_size
            ):
                merged = components[left_id] | components[right_id]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_set),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("width, tile_shingles", [(2, 1_000_000), (5, 2_000)])
def test_groups_match_brute_force(spark, width, tile_shingles):
    rng = random.Random(width)
    texts = [random_text(rng, 30 * width) for _ in range(4)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(6)))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "oNE\v",
        "one two",
        "É",
        "é",
        texts[0].upper().replace(" ", "\t\n"),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-9))
    rows += [rows[0], (None, texts[1]), (5, "another text under a used id")]
    result = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)),
        width,
        tile_shingles=tile_shingles,
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, width))


def test_applies_exact_jaccard_threshold_to_full_text(spark):
    words = [word(word_id) for word_id in range(200_000)]
    rows = [
        (1, " ".join(words[:100])),
        (2, " ".join(words[:80])),
        (3, " ".join(words[100:200])),
        (4, " ".join(words[100:179])),
        (5, " ".join(words[1_000:101_000])),
        (6, " ".join(words[1_000:61_000] + words[150_000:190_000])),
        (7, " ".join(words[11_000:101_000])),
    ]
    result = near_duplicate_groups(documents(spark, rows), 1).select(
        "doc_id", "component_id"
    )
    assert dict(result.collect()) == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 5}


@pytest.fixture
def seats(monkeypatch):
    """Record the number of document-to-tile assignments in each step."""
    original_tiles = near_duplicates._tiles
    assignment_counts = []

    def spy_on_tiles(*args):
        assignment_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    return assignment_counts


def test_many_duplicates_scale_linearly_when_bucket_min_id_is_not_a_duplicate(
    spark, seats
):
    words = [word(word_id) for word_id in range(100)]
    rows = [
        (0, " ".join(words[:79])),
        *((doc_id, " ".join(words)) for doc_id in range(1, 601)),
    ]
    result = near_duplicate_groups(documents(spark, rows), 1, tile_shingles=8_000)
    assert dict(result.groupBy("component_id").count().collect()) == {0: 1, 1: 600}
    assert min(seats) > 600 and sum(seats) < 5 * 600


def test_prunes_candidates_that_only_share_a_passage_without_missing_matches(
    spark, seats
):
    passage = [word(word_id) for word_id in range(80)]
    unique_word_counts = {**dict.fromkeys(range(300), 21), 300: 20, 301: 20, 302: 0}
    rows = [
        (doc_id, " ".join(passage + [f"{doc_id}-{n}" for n in range(count)]))
        for doc_id, count in unique_word_counts.items()
    ]
    result = near_duplicate_groups(documents(spark, rows), 1, tile_shingles=8_000)
    assert (
        to_multiset(result) == to_multiset(brute_force(rows, 1))
        and result.where("NOT kept").count() == 2
    )
    assert seats[1] < 300


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    hasher = MinMaxHasher(1, bands=8, band_size=8)
    match_rates = defaultdict(list)
    for trial in range(2_000):
        words = [word(10 * trial + position) for position in range(3)]
        _, (left_signature, right_signature) = hasher.signatures(
            pa.array([" ".join(words), " ".join(words[:2])])
        )
        match_rates["both"].append(np.mean(left_signature == right_signature))
        match_rates["minima"].append(
            np.mean(left_signature[:32] == right_signature[:32])
        )
    assert np.mean(match_rates["both"]) == pytest.approx(2 / 3, abs=0.005)
    assert np.var(match_rates["both"]) < np.var(match_rates["minima"]) / 2


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(1), 50)
    other_text = random_text(random.Random(2), 50)
    rows = [
        (2, text),
        (1, text + " end"),
        (1, text + " end"),
        (3, other_text),
        (4, None),
        (5, None),
        (None, text),
    ]
    result = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(rows[2:])
    assert_clashing_columns_preserved(result)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_dedup_matches_brute_force_on_sample(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet")
        .select([0, 1])
        .to_pylist()
    ]
    assert to_multiset(near_dedup(spark, sample)) == to_multiset(brute_force(rows, 2))
