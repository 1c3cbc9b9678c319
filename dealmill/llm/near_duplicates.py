"""Near-duplicate detection with min-max hashing (Ji et al., "Min-max hash for Jaccard similarity", 2013).

Each permutation of the shingles yields two values, its minimum and its maximum. Each matches between two documents with
probability equal to their Jaccard similarity, so a signature needs half as many permutations as MinHash and has
slightly lower variance. Documents that match on a whole band of the signature share an LSH *bucket*.

The result equals an exact comparison of all pairs in every bucket, but candidate pairs are never materialized:

1. Compare each document with the smallest id in any of its buckets. This resolves exact duplicates in linear time.
2. Group the buckets that still span several components by their largest one. Documents outside it are *outliers*.
3. Prune outliers that have too many shingles unique within their group to reach the threshold. This resolves documents
   that only share a passage, also in linear time.
4. Compare the remaining outliers with each other and with the largest component. Only this step is quadratic, because
   no edge may be missed.

Comparisons run in *tiles* of bounded size, and each tile returns at most one edge per document. In the intermediate
DataFrames, ``host`` is the key of a comparison group and ``is_stray`` flags its outliers.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from dealmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    run_starts,
    iter_text_slices,
)
from dealmill.llm.words import Words
from dealmill.operators.graph import connected_pairs
from dealmill.operators.joins import skew_join
from dealmill.sources.scratch import materialize

_SHINGLES_AT_ONCE = 512
# Per-document overhead added to the shingle count, which bounds the number of short documents in a tile.
_DOCUMENT_WEIGHT = 100
_FINEST_CUT = 32
_CROWD, _DRAWN_GUESTS = 32, 6


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    bands: int = 64,
    band_size: int = 8,
    tile_shingles: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct n-grams of
    ``shingle_words`` words, or a single shingle of all words if there are fewer. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold``, and groups are the connected components of the matches. There
    are no false positives. A pair with similarity s is missed with probability (1 - s ** band_size) ** bands, which is
    below 1e-5 by default. ``tile_shingles`` controls memory use per task.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows with the same id count as one
    document with the matches of all its texts. A row with a null id has no component and is kept. Other columns are
    ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or bands % 2:
        raise ValueError(
            "The threshold must be in (0, 1], a shingle must have words, and the bands must be even."
        )
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    sketch = arrow_udf(
        MinMaxHasher(shingle_words, bands, band_size).sketch,
        "n_shingles long, buckets array<long>",
    )
    sketches = materialize(
        texts.select("id", sketch("text").alias("sketch")).select("id", "sketch.*")
    )

    candidates = _shared_buckets(sketches)
    group_keys = candidates.groupBy("id").agg(F.min("smallest").alias("host"))
    sizes = sketches.groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles"), count("*").alias("rows")
    )
    documents = materialize(group_keys.join(sizes, "id")).withColumn(
        "component", col("id")
    )
    # The candidate set grows with the corpus, so avoid a broadcast join regardless of Spark's size estimate.
    texts = materialize(
        texts.join(documents.hint("shuffle_hash"), "id", "left_semi").distinct()
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, shingle_words, min_similarity)

    def find_edges(meetings: DataFrame) -> DataFrame:
        tiles = (
            _tiles(meetings, tile_shingles // 2).hint("shuffle_hash").join(texts, "id")
        )
        return tiles.groupBy("host", "low", "high").applyInArrow(
            compare, "a long, b long"
        )

    components = materialize(
        _merge_components(documents, find_edges(_group_by_smallest_id(documents)))
    )
    comparison_groups = _group_by_largest_component(candidates, components)
    prunable = _find_prunable_outliers(
        comparison_groups, documents, texts, shingle_words, min_similarity
    )
    comparison_groups = materialize(
        comparison_groups.join(prunable, ["host", "id"], "left_anti")
    )
    components = _merge_components(components, find_edges(comparison_groups)).drop(
        "n_shingles"
    )

    min_ids = components.groupBy("component").agg(F.min("id").alias("smallest"))
    groups = sketches.select("id", "n_shingles").join(
        skew_join(components, min_ids, ["component"]), "id", "left"
    )
    component_id = coalesce("smallest", "id")
    return groups.select(
        col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all columns, deduplicated on id and text."""
    groups = near_duplicate_groups(
        docs, id_column=id_column, text_column=text_column, **options
    )
    id_counts = groups.groupBy(col(id_column).alias("id"), "kept").count()
    duplicate_ids = materialize(id_counts.where(~col("kept") | (col("count") > 1)))
    same_id = docs[id_column].eqNullSafe(duplicate_ids["id"])
    unique = docs.join(duplicate_ids, same_id, "left_anti")
    if duplicate_ids.where("kept").isEmpty():
        return unique

    repeated = docs.join(duplicate_ids.where("kept"), same_id, "left_semi")
    repeated = repeated.select(id_column, sha2(text_column, 256), struct("*")).toDF(
        "id", "digest", "row"
    )
    deduplicated = repeated.groupBy("id", "digest").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique.union(deduplicated.select("row.*"))


class MinMaxHasher:
    """Computes min-max hash signatures and LSH buckets for texts.

    A band holds only minima or only maxima, so that its values come from different permutations and are independent.
    """

    def __init__(self, shingle_words: int, bands: int, band_size: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        n_permutations = bands * band_size // 2
        self._width = shingle_words
        self._factors = rng.integers(1 << 32, size=n_permutations, dtype=np.uint32) | 1
        self._shifts = rng.integers(1 << 32, size=n_permutations, dtype=np.uint32)
        self._band_factors = (
            rng.integers(1 << 64, size=(bands, band_size), dtype=np.uint64) | 1
        )

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count and signature: the minima of all permutations, then the maxima."""
        hashes, offsets = Words(texts).shingle_hashes(self._width)
        sizes = np.zeros(len(texts), np.int64)
        minima = np.full(
            (len(texts), len(self._factors)), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
            shingles = np.sort(hashes[start:stop])
            shingles = shingles[run_starts(shingles)].astype(np.uint32)
            sizes[row] = len(shingles)
            for chunk_start in range(0, len(shingles), _SHINGLES_AT_ONCE):
                permuted = (
                    shingles[chunk_start : chunk_start + _SHINGLES_AT_ONCE, None]
                    * self._factors
                )
                permuted += self._shifts
                np.minimum(minima[row], permuted.min(axis=0), out=minima[row])
                np.maximum(maxima[row], permuted.max(axis=0), out=maxima[row])
        return sizes, np.hstack([minima, maxima])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return ``n_shingles`` and the LSH ``buckets`` of each text. A text without shingles has no buckets."""
        sketches = []
        for text_slice in iter_text_slices(texts):
            sizes, signatures = self.signatures(text_slice)
            bands = signatures[sizes > 0].reshape(-1, *self._band_factors.shape)
            buckets = mix64((bands * self._band_factors).sum(axis=2)).view(np.int64)
            offsets = lengths_to_offsets((sizes > 0) * len(self._band_factors)).astype(
                np.int32
            )
            columns = [
                pa.array(sizes),
                pa.ListArray.from_arrays(offsets, buckets.ravel()),
            ]
            sketches.append(
                pa.StructArray.from_arrays(columns, ["n_shingles", "buckets"])
            )
        return pa.concat_arrays(sketches)


def _shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket that has more than one, along with the bucket's ``smallest`` id."""
    members = sketches.where(isnotnull("id")).select(
        "id", explode("buckets").alias("bucket")
    )
    sizes = members.groupBy("bucket").agg(
        F.min("id").alias("smallest"), count("*").alias("members")
    )
    # Materializing gives the shared buckets their own shuffle, which lets adaptive execution split a skewed bucket.
    shared = materialize(sizes.where(col("members") > 1).drop("members"))
    return materialize(members.join(shared.hint("shuffle_hash"), "bucket"))


def _group_by_smallest_id(documents: DataFrame) -> DataFrame:
    """Build comparison groups by ``host``, whose document is the pivot that every member is compared with.

    Pivots are flagged as outliers. The pivot of a large group may match none of its members, which would leave each
    slice as a separate component. A few members are therefore sampled as extra pivots to connect the slices.
    """
    members = documents.where(col("id") != col("host"))
    sampled = [min_by("id", xxhash64("id", lit(seed))) for seed in range(_DRAWN_GUESTS)]
    pivots = when(
        count("*") > _CROWD, array_distinct(array("host", *sampled))
    ).otherwise(array("host"))
    pivots = (
        members.groupBy("host")
        .agg(pivots.alias("ids"))
        .select("host", explode("ids").alias("id"))
    )
    pivots = pivots.join(documents.drop("host"), "id").withColumn("is_stray", lit(True))
    return members.withColumn("is_stray", lit(False)).unionByName(pivots)


def _group_by_largest_component(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Build comparison groups from buckets that span several components, keyed by each bucket's largest component."""
    members = materialize(
        candidates.join(components, "id").select("bucket", "id", "component")
    )
    sizes = members.groupBy("bucket", "component").count()
    largest = max_by("component", struct("count", "component")).alias("host")
    unresolved = (
        sizes.groupBy("bucket")
        .agg(largest, count("*").alias("components"))
        .where(col("components") > 1)
    )
    groups = (
        members.join(materialize(unresolved), "bucket")
        .select("host", "id")
        .distinct()
        .join(components, "id")
    )
    return materialize(groups.withColumn("is_stray", col("component") != col("host")))


def _find_prunable_outliers(
    meetings: DataFrame,
    documents: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return ``host`` and ``id`` of outliers that share too few shingles with their group to reach the threshold.

    Only groups with many outliers are checked. Hash collisions are safe, since they only make shingles look shared. An
    id with several rows is never pruned, because any one of its texts could match.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        parts = (
            Words(text_slice).shingle_hashes(width)
            for text_slice in iter_text_slices(batch)
        )
        lists = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
            for hashes, offsets in parts
        ]
        return pa.concat_arrays(lists)

    large_groups = (
        meetings.where("is_stray").groupBy("host").count().where(col("count") > _CROWD)
    )
    members = (
        skew_join(meetings, large_groups, ["host"], "left_semi")
        .hint("shuffle_hash")
        .join(texts, "id")
    )
    postings = members.select(
        "host", "id", "is_stray", explode_outer(hash_shingles("text")).alias("shingle")
    )
    postings = postings.groupBy("host", "shingle").agg(
        F.min("id"), F.max("id"), F.min("is_stray")
    )
    postings = postings.toDF("host", "shingle", "id", "last_id", "is_stray")
    unshared_counts = (
        postings.where("is_stray AND id = last_id").groupBy("host", "id").count()
    )
    outliers = unshared_counts.join(
        documents.where("rows = 1").select("id", "n_shingles"), "id"
    )
    size = col("n_shingles")
    shared = col("n_shingles") - col("count")
    return outliers.where(
        shared * threshold.denominator < size * threshold.numerator
    ).select("host", "id")


def _tiles(meetings: DataFrame, slice_shingles: int) -> DataFrame:
    """Assign each group's documents to tiles so that every outlier shares a tile with every other document.

    Outliers are hash-partitioned into the first slices and the other documents into the remaining ones. A tile is a
    pair of slices, ``low`` and ``high``, at least one of which holds outliers. When outliers are few they are cheap to
    replicate, so the other documents go into smaller slices, which spreads a large group over more tasks.
    """
    is_outlier = col("is_stray")
    weight = least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(slice_shingles))
    outlier_size, other_size = (
        F.sum(when(condition, weight)) for condition in (is_outlier, ~is_outlier)
    )
    limit = least(
        greatest(outlier_size, F.max(weight), lit(slice_shingles / _FINEST_CUT)),
        lit(slice_shingles),
    )
    slice_counts = meetings.groupBy("host").agg(
        ceil(outlier_size / slice_shingles).alias("strays"),
        ceil(other_size / limit).alias("others"),
    )
    n_outlier = col("strays")
    n_other = col("others")
    id_hash = xxhash64("id")
    assigned = skew_join(meetings, slice_counts, ["host"]).select(
        "host",
        "id",
        "component",
        when(is_outlier, pmod(id_hash, n_outlier))
        .otherwise(n_outlier + pmod(id_hash, n_other))
        .alias("own"),
        explode(
            sequence(
                lit(0), when(is_outlier, n_outlier + n_other).otherwise(n_outlier) - 1
            )
        ).alias("partner"),
    )
    return assigned.where(col("own") != col("partner")).select(
        "host",
        least("own", "partner").alias("low"),
        greatest("own", "partner").alias("high"),
        "id",
        "component",
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return each ``id`` with its updated ``component``."""
    relabelled = skew_join(
        components,
        connected_pairs(edges).toDF("component", "merged"),
        ["component"],
        "left",
    )
    return relabelled.select(
        "id", "n_shingles", coalesce("merged", "component").alias("component")
    )


def _compare_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return edges ``a``-``b`` that connect a tile's components exactly as an all-pairs comparison would.

    The graph traversal starts from the largest component. Each visited text is compared only with unvisited ones, so a
    group of duplicates takes one pass, and texts already in the same component are never compared.
    """
    sets = _TileShingleSets(tile["text"], width, threshold)
    labels, component_of, sizes = np.unique(
        tile["component"].to_numpy(), return_inverse=True, return_counts=True
    )
    unvisited = sets.hopeful[
        np.argsort(-sizes[component_of[sets.hopeful]], kind="stable")
    ]
    a, b = [], []
    while len(unvisited):
        reached = component_of[unvisited[:1]]
        frontier = []
        connected = []
        while True:
            if len(reached):
                is_reached = np.isin(component_of[unvisited], reached)
                frontier += unvisited[is_reached].tolist()
                connected += labels[reached].tolist()
                unvisited = unvisited[~is_reached]
                similar_to = sets.comparer(unvisited)
            if not (frontier and len(unvisited)):
                break
            reached = component_of[unvisited[similar_to(frontier.pop())]]
        root, *rest = sorted(set(connected))
        a, b = a + rest, b + [root] * len(rest)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


class _TileShingleSets:
    """The exact shingle sets of a tile. ``hopeful`` indexes the candidates: texts sharing enough shingles to match."""

    def __init__(self, texts: pa.ChunkedArray, width: int, threshold: Fraction):
        codes, offsets = Words(texts).shingle_codes(width)
        entries = np.sort(
            np.repeat(np.arange(len(texts)), np.diff(offsets)) << 32 | codes
        )
        entries = entries[run_starts(entries)]
        rows, codes = entries >> 32, entries & 0xFFFFFFFF
        doc_frequency = np.bincount(codes)
        is_shared = doc_frequency[codes] > 1

        self._threshold = threshold
        self._sizes = np.bincount(rows, minlength=len(texts))
        self._counts = np.bincount(rows[is_shared], minlength=len(texts))
        self._codes, self._offsets = codes[is_shared], lengths_to_offsets(self._counts)
        self._held = np.zeros(len(doc_frequency), bool)
        self.hopeful = np.flatnonzero(
            self._enough(self._counts, self._sizes) & (self._counts > 0)
        )

    def comparer(self, rows: np.ndarray):
        """Return a function that computes a mask of the candidate ``rows`` that are similar to a given row."""
        codes = self._codes[ranges(self._offsets[rows], self._counts[rows])]
        starts = lengths_to_offsets(self._counts[rows])[:-1]
        sizes = self._sizes[rows]

        def similar_to(row: int) -> np.ndarray:
            row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
            self._held[row_codes] = True
            intersection = np.add.reduceat(self._held[codes], starts, dtype=np.int64)
            self._held[row_codes] = False
            return self._enough(intersection, sizes + self._sizes[row] - intersection)

        return similar_to

    def _enough(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
