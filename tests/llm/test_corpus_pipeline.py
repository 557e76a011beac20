"""The corpus pipeline holds one step's result on disk, not all of them."""

from pathlib import Path

import corpus_pipeline
import pytest

from visitflow.llm.ngram_join import keep_one_of_each
from visitflow.sources.workspace import Workspace, shared_root


def _tables(spark) -> set[Path]:
    return set(Path(shared_root(spark).removeprefix("file:")).glob("visitflow/*/*"))


def test_a_result_is_deleted_once_the_next_one_is_written(spark, tmp_path, monkeypatch):
    spark.range(9).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    drop_least = [(f"drop {k}", lambda s, docs, d, k=k: docs.where(f"doc_id > {k}")) for k in range(3)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", drop_least)
    before = _tables(spark)
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert len(_tables(spark) - before) == 1
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_near_copies_leave_no_tables_of_shingles(spark, workspace):
    text = " ".join(f"w{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "else")], "doc_id long, text string")
    before = _tables(spark)
    assert sorted(r.doc_id for r in keep_one_of_each(docs, workspace, 2).collect()) == [1, 3]
    assert {p.name for p in _tables(spark) - before} == {"linked", "shared_groups"}


def test_only_folders_of_this_run_are_deleted(spark, tmp_path):
    kept = Workspace(spark, str(tmp_path))
    kept.replace("numbers", spark.range(3))
    with pytest.raises(ValueError, match="not made by this run"):
        kept.delete()
    assert kept.read("numbers").count() == 3
