"""Every corpus job gives an empty result for empty tables."""

from __future__ import annotations

import pytest

from pluvio.llm import jobs

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
          "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string",
          "embeddings": "vec_id long, embedding array<float>, label int", "benchmark": "item_id long, text string"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize("job", ["near_duplicates", "quality_scores", "page_texts", "quality_rules", "token_digests",
                                 "nearest_vectors", "source_mix", "token_files", "secret_findings", "vector_code_table",
                                 "language_model_scores", "importance_ranks"])
def test_empty(spark, folder, job):
    assert getattr(jobs, job)(spark, folder).collect() == []
