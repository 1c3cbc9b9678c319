import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from dealmill.llm.attention import GatedAttention
from dealmill.llm.quality import fit_quality
from dealmill.llm.queries import (
    quality_scores,
    read_table,
    toxicity_chain,
    toxicity_scores,
)
from dealmill.llm.toxicity import ClassifierChain, LogisticModel, WordSets, fit_toxicity
from dealmill.llm.training import labelled_sample
from tests.compare import to_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)

FIT_FUNCTIONS = {
    "quality.score": lambda docs, labels: fit_quality(docs, labels, "label", steps=100),
    "toxicity.label": lambda docs, labels: fit_toxicity(
        docs, labels.selectExpr("*", "label a"), ["a", "label"]
    ),
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [
            *((doc_id, f"{doc_id:04}") for doc_id in range(200)),
            (7, "9999"),
            (None, "none"),
        ],
    )
    labels = make_labels_df(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(5, 400)),
            (8, 1),
            (1, None),
            (None, 1),
        ],
    )

    def draw_sample(df, **limits):
        columns = {"id_column": "doc_id", "text_column": "text"}
        data, _, sampled_labels = labelled_sample(
            df, labels, ["label"], lambda texts: texts, **columns, **limits
        )
        return list(zip(data.view("S4").astype(int).tolist(), sampled_labels[:, 0]))

    full_sample = draw_sample(docs, max_rows=1_000, max_bytes=10_000)
    assert sorted(full_sample) == [
        (doc_id, doc_id % 2 or doc_id == 8) for doc_id in range(5, 200)
    ]
    assert (
        draw_sample(docs.repartition(5), max_rows=30, max_bytes=10_000)
        == full_sample[:30]
    )
    assert draw_sample(docs, max_rows=30, max_bytes=41) == full_sample[:10]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weights.shape
        for name, weights in GatedAttention.initial(5, rng).weights.items()
    }
    network = GatedAttention(
        {name: 0.3 * rng.normal(size=shape) for name, shape in shapes.items()}
    )
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        scores, _ = GatedAttention(
            network.weights | {name: network.weights[name] + delta}
        ).predict(instances, offsets)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for name, gradient in network.gradients(
        instances, offsets, labels, np.ones(3)
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_low_quality_passage_in_long_text(spark):
    rng = random.Random(0)
    junk = "### $$$ %%% " * 60

    def make_text(is_good, words_before, words_after):
        return f"{random_text(rng, words_before)} {'' if is_good else junk} {random_text(rng, words_after)}"

    docs = documents(
        spark,
        (
            (n, make_text(n % 2, rng.randrange(600), rng.randrange(600)))
            for n in range(300)
        ),
    )
    model = fit_quality(
        docs, make_labels_df(spark, ((n, n % 2) for n in range(300))), "label"
    )
    test_rows = [(0, make_text(False, 20_000, 3)), (1, make_text(True, 20_000, 3))]
    bad, good = (
        row.quality
        for row in model.score(documents(spark, test_rows)).orderBy("doc_id").collect()
    )
    assert bad.score < 0.1 < 0.9 < good.score
    assert "###" in test_rows[0][1][bad.focus_start : bad.focus_stop]


def test_chaining_improves_accuracy_on_sparsely_labelled_category():
    """The last category has too few labels to learn from word features, but can be derived from the first two."""
    rng = random.Random(0)
    labels = np.array(
        [[rng.random() < 0.3, rng.random() < 0.3] for _ in range(2_000)], float
    )
    # Use synthetic placeholders for abusive words.
    texts = [
        " ".join(
            [
                random_text(rng, 30),
                *(
                    f"{prefix}{rng.randrange(30)}"
                    for prefix in compress(["Rude", "grim"], row)
                ),
            ]
        )
        for row in labels
    ]
    labels = np.column_stack([labels, labels.max(axis=1)])
    train_labels = labels[:1_500].copy()
    train_labels[40:, 2] = np.nan
    train_features = WordSets.of(pa.array(texts[:1_500]))
    test_features = WordSets.of(pa.array(texts[1_500:]))

    chained_scores = ClassifierChain.fit(
        train_features, train_labels, ["insult", "threat", "toxic"]
    ).predict(test_features)
    standalone_scores = ClassifierChain.fit(
        train_features, train_labels[:, 2:], ["toxic"]
    ).predict(test_features)
    assert ((chained_scores > 0.5) == labels[1_500:]).mean(axis=0).min() > 0.98
    assert ((standalone_scores > 0.5) == labels[1_500:, 2:]).mean() < 0.8


def test_chain_gives_low_weight_to_overfitted_upstream_model():
    rng = random.Random(0)
    features = WordSets.of(
        pa.array([random_text(rng, 2_000, vocabulary=60_000) for _ in range(300)])
    )
    random_labels = np.array([rng.random() < 0.1 for _ in range(300)], float)
    chain = ClassifierChain.fit(
        features, np.column_stack([random_labels, random_labels]), ["first", "second"]
    )
    in_sample_scores = chain.predict(features)[:, :1]
    assert ((in_sample_scores[:, 0] > 0.5) == random_labels).all()
    assert (
        chain.links["second"].dense_weights[-1]
        < 0.5
        < LogisticModel.fit(features, in_sample_scores, random_labels).dense_weights[-1]
    )


def test_tokenization_ignores_case_and_punctuation():
    word_sets = WordSets.of(pa.array(["«ÄRGER»—now!", "now ärger ärger"]))
    assert (
        word_sets.offsets.tolist() == [0, 2, 4]
        and word_sets.slots[:2].tolist() == word_sets.slots[2:].tolist()
    )


@pytest.mark.parametrize("score", FIT_FUNCTIONS)
def test_scores_edge_case_rows_and_preserves_columns(spark, score):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(0), 300_000)]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (5, texts[5]), (None, texts[5])])
    )
    scored = FIT_FUNCTIONS[score](
        docs,
        make_labels_df(spark, [*((n, n % 2) for n in range(9)), (9, None), (None, 1)]),
    ).score(docs)
    scores = scored.select("doc_id", score).collect()
    assert len(scores) == len(texts) + 2 and all(0 <= value <= 1 for _, value in scores)
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[5] == dict(scores)[None]
    assert_clashing_columns_preserved(scored)


@pytest.mark.parametrize("score", FIT_FUNCTIONS)
def test_handles_empty_inputs_and_single_class(spark, score):
    docs = documents(spark, [(1, "one text"), (2, "another text")])
    empty_docs = documents(spark, [])
    untrained_model = FIT_FUNCTIONS[score](empty_docs, make_labels_df(spark, []))
    assert (
        to_multiset(untrained_model.score(docs).select(score))
        == to_multiset([(0.5,)] * 2)
        and untrained_model.score(empty_docs).collect() == []
    )
    single_class_model = FIT_FUNCTIONS[score](
        docs, make_labels_df(spark, [(1, 1), (2, 1)])
    )
    assert single_class_model.score(docs).agg(F.min(score)).first()[0] > 0.9


def test_quality_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample, tmp_path
):
    scores = quality_scores(spark, sample)
    labels = read_table(spark, sample, "labels")
    labelled_scores = scores.join(labels, "doc_id")
    assert (
        labelled_scores.where("held_out")
        .agg(avg((col("predicted") == col("quality")).cast("int")))
        .first()[0]
        > 0.97
    )

    flipped_labels = labelled_scores.select(
        "doc_id", expr("if(held_out, 1 - quality, quality)").alias("quality")
    )
    pq.write_table(flipped_labels.toArrow(), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert to_multiset(quality_scores(spark, str(tmp_path))) == to_multiset(scores)


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, test_data):
    docs, labels = (
        read_table(spark, str(test_data / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scored = toxicity_chain(docs, labels.where("doc_id % 5 != 0")).score(docs)
    scored = scored.join(labels.where("doc_id % 5 = 0"), "doc_id")
    positive_rates = dict(
        scored.groupBy("toxic")
        .agg(avg((col("toxicity.toxic") > 0.5).cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_toxicity_classifies_every_sample_document(spark, sample):
    predictions = toxicity_scores(spark, sample).where("toxic = (toxic_score > 0.5)")
    assert to_multiset(predictions.select("doc_id")) == to_multiset(
        read_table(spark, sample, "documents").select("doc_id")
    )
