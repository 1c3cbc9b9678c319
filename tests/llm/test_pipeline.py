import random

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from dealmill.sources.scratch import materialize
from tests.compare import sorted_values
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


@pytest.fixture
def folder(spark, tmp_path, vocabularies):
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content_and_preserves_clean_documents(
    spark, folder
):
    rng = random.Random(0)
    # "grr" is a synthetic placeholder for toxic content.
    texts = {
        doc_id: random_text(rng, 150) + " grr" * (doc_id % 4 == 0)
        for doc_id in range(100)
    }
    duplicate_text = "\n".join(random_text(rng, 8) for _ in range(6))
    unique_text = random_text(rng, 100).upper()
    texts |= {
        101: "Grr! " + random_text(rng, 150),
        102: duplicate_text,
        103: duplicate_text,
        104: texts[1] + " end",
    }
    texts |= {
        105: unique_text + texts[2],
        106: None,
        107: "",
        108: random_text(rng, 100_000),
        None: random_text(rng, 20),
    }
    docs_df = with_clashing_columns(documents(spark, [*texts.items(), (3, texts[3])]))
    docs_df = docs_df.withColumn("n_chars", length("text"))

    ids_by_stage = [set(texts)]
    columns = docs_df.columns
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == columns
        ids_by_stage.append(set(sorted_values(docs_df, "doc_id")))
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{*range(0, 100, 4), 101}, {103}, {104}, set()]
    assert (
        docs_df.count() == len(ids_by_stage[-1])
        and docs_df.where("NOT n_chars <=> length(text)").isEmpty()
    )
    assert dict(docs_df.select("doc_id", "text").collect()) == {
        doc_id: texts[doc_id] for doc_id in ids_by_stage[-1]
    } | {105: unique_text}
    assert_clashing_columns_preserved(docs_df)
    assert (
        set(sorted_values(STAGES[-1][1](spark, docs_df, folder), "doc_id"))
        == ids_by_stage[-1]
    )


def test_empty_input_produces_no_sequences(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []
