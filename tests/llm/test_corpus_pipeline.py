from collections import Counter

import corpus_pipeline
from duebook.llm import queries
from duebook.operators.lineage import materialize_to_parquet
from tests.helpers import get_data_dir
from tests.llm.corpus import (
    documents,
    create_edge_case_documents,
    reference_token_ids,
    read_sample_rows,
)


def run_pipeline_stages(spark, docs) -> list[list]:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        result = materialize_to_parquet(stage(spark, docs, get_data_dir("sf0.001")))
        assert result.dtypes == docs.dtypes or stage is corpus_pipeline.pack
        results.append(result.collect())
        docs = result
    return results


def assert_all_packed(mixed_docs: list, chunks: list) -> None:
    vocabulary = queries.load_default_vocabulary()
    expected = Counter(
        (doc.doc_id, token)
        for doc in mixed_docs
        for token in reference_token_ids(vocabulary, doc.text)
    )
    assert (
        Counter(
            (chunk.doc_id, token)
            for chunk in chunks
            for token in memoryview(chunk.ids).cast("I")
        )
        == expected
    )


def test_pipeline_filters_deduplicates_mixes_and_packs(spark):
    rows = read_sample_rows(
        "documents", "doc_id", "text", "lang", "source", scale="sf0.001"
    )
    original_id, text, *metadata = max(sorted(rows), key=lambda row: len(row[1]))
    extra_rows = [
        (9001, "12 34 !", *metadata),
        (9002, text.replace(" ", "  "), *metadata),
        (9003, f"{text} end", *metadata),
    ]
    *stage_outputs, chunks = run_pipeline_stages(
        spark, documents(spark, rows + extra_rows)
    )
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(doc.doc_id for doc in docs) for docs in stage_outputs
    )
    assert {row[0] for row in rows if len(row[1]) > 100} <= set(filtered)
    assert [
        sorted(ids.keys() & {original_id, 9001, 9002, 9003})
        for ids in (filtered, exact_deduped, near_deduped)
    ] == [
        [original_id, 9002, 9003],
        [original_id, 9003],
        [original_id],
    ]
    assert set(mixed) < set(near_deduped) and set(mixed.values()) == {1, 2}
    assert_all_packed(stage_outputs[-1], chunks)


def test_pipeline_handles_edge_case_rows(spark):
    *_, mixed_docs, chunks = run_pipeline_stages(
        spark, create_edge_case_documents(spark)
    )
    assert mixed_docs
    assert_all_packed(mixed_docs, chunks)


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
