import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentlens.llm import jaccard_join


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows that each stage gets and returns, over a table with NULLs and repeated texts added."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).select((F.col("doc_id") + 90000).alias("doc_id"), F.lit(None).cast("string").alias("text"),
                               F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"), "n_chars")
    copies = docs.where("length(text) > 900").limit(5).withColumn("doc_id", F.col("doc_id") + 80000)
    table = docs.unionByName(odd).unionByName(copies)
    results = [table]
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = str(tmp_path_factory.mktemp("stages") / str(place))
        stage(spark, results[-1], folder).write.parquet(out)
        results.append(spark.read.parquet(out))
    return results


def test_columns_stay_until_the_last_stage(stages):
    assert all(sorted(r.columns) == sorted(stages[0].columns) for r in stages[:-1])
    assert stages[-1].columns == ["doc_id", "n_tokens", "ids"]


def test_one_document_of_each_text_stays(stages):
    before = {(r.text or "").lower() for r in stages[1].collect()}
    after = [(r.text or "").lower() for r in stages[2].collect()]
    assert sorted(after) == sorted(before)


def test_no_near_copies_are_left(stages):
    kept = [jaccard_join.shingles(r.text or "") for r in stages[3].collect()]
    for i, one in enumerate(kept):
        for two in kept[:i]:
            shared = len(np.intersect1d(one, two))
            assert not shared or shared < 0.8 * (len(one) + len(two) - shared)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark, stage):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, one), (1, one), (2, two), (2, three), (3, three), (1, two), (None, one), (None, four), (None, four)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string")
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.text: r.doc_id for r in kept.collect()}
    assert kept.count() == 4 and set(found) == {one, two, three, four}
    largest = stage is corpus_pipeline.drop_exact_copies
    assert found == {one: 1, two: 2 if largest else 1, three: 3 if largest else 2, four: None}


def test_mix_repeats_documents_and_all_are_encoded(stages):
    mixed, encoded = stages[4].collect(), stages[5].collect()
    assert max(Counter(r.doc_id for r in mixed).values()) == 2
    assert Counter(r.doc_id for r in mixed) == Counter(r.doc_id for r in encoded)
    assert all(len(r.ids) == 4 * r.n_tokens for r in encoded)


def test_run_applies_all_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 100


def test_stages_accept_an_empty_table(spark, stages):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, stages[0].limit(0), folder).count() == 0
