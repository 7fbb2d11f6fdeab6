"""The pipeline's stages on repeated rows, missing ids and clashing column names."""

from __future__ import annotations

import corpus_pipeline
import pytest
from conftest import tables

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "_row string, toxicity string, quality string")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of distinct words, so that no two of them are alike."""
    def text(i):
        return " ".join(f"word{chr(97 + i)}{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60))

    rows = [(i, text(i)) for i in range(6)]
    rows += [(0, text(0)), (1, text(7)), (None, text(8)), (None, text(9)), (None, text(2)),
             (12, None), (13, "")]
    return spark.createDataFrame([(i, t, None, "s", None, "r", "t", "q") for i, t in rows], SCHEMA)


def test_filters_keep_rows_and_columns(spark, docs):
    for stage, kept in ((corpus_pipeline.drop_toxic, 13), (corpus_pipeline.drop_poor, 11)):
        found = stage(spark, docs, tables("sf0.001"))
        assert found.columns == docs.columns
        assert [r[5:] for r in found.collect()] == [("r", "t", "q")] * kept


def test_one_of_each_group_stays(spark, docs):
    found = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert found.columns == docs.columns
    ids = sorted((-1 if r.doc_id is None else r.doc_id) for r in found.collect())
    assert ids == [-1, -1, 0, 1, 1, 2, 3, 4, 5, 12, 13]


def test_a_lone_source_is_taken_once(spark, docs):
    found = corpus_pipeline.mix(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, docs.collect()))


def test_stages_accept_no_rows(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), tables("sf0.001")).collect() == []
