import pytest

import corpus_pipeline
from ridemill.llm import queries
from ridemill.scratch import materialize
from ridemill.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, documents

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.fixture(scope="module", autouse=True)
def models_fitted_once(spark, sample_dir):
    toxicity_model = queries.toxicity_model(spark, sample_dir)
    quality_model = queries.quality_model(spark, sample_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "toxicity_model", lambda *_: toxicity_model)
        patch.setattr(corpus_pipeline, "quality_model", lambda *_: quality_model)
        yield


def test_pipeline_filters_expected_documents_per_stage_and_encodes_the_rest(
    spark, sample_dir, tmp_path, monkeypatch
):
    benchmark_df = read_table(spark, sample_dir, "benchmark")
    item_texts = [item.text for item in benchmark_df.collect()]
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    quality_docs = (
        labelled_df.filter("quality = 1 AND toxic = 0 AND n_chars BETWEEN 900 AND 2000")
        .orderBy("doc_id")
        .collect()
    )
    clean_texts = [
        doc.text
        for doc in quality_docs
        if not any(item in doc.text for item in item_texts)
    ][:8]
    # Synthetic bad documents: toxic, low quality, exact duplicate, near duplicate and benchmark-contaminated.
    bad_texts = [
        f"{clean_texts[5]} 1d10t stupid l o s e r moron scum",
        clean_texts[6].upper().replace(" ", "!! "),
    ]
    bad_texts += [
        clean_texts[0],
        f"{clean_texts[1]} and so on",
        f"{clean_texts[7]} {item_texts[0]}",
    ]
    documents(spark, list(enumerate(clean_texts[:5] + bad_texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: outputs.append(materialize(df)) or outputs[-1],
    )

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    remaining_ids = [
        sorted(row.doc_id for row in output.collect()) for output in outputs[:-1]
    ]
    assert remaining_ids == [
        [0, 1, 2, 3, 4, *ids] for ids in ([6, 7, 8, 9], [7, 8, 9], [9], [])
    ]
    samples = encoded_df.select("doc_id", "sample", "decodes_back").collect()
    assert sorted(samples) == [
        (doc_id, sample_index, True) for doc_id in range(5) for sample_index in range(3)
    ]


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filters_do_not_modify_edge_case_rows_or_conflicting_columns(
    spark, sample_dir, stage
):
    docs_df = documents(spark, EDGE_CASE_ROWS, row=1, toxicity_score=2, quality_score=3)
    filtered_df = stage(spark, docs_df, sample_dir)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(rows) <= {(*row, 1, 2, 3) for row in EDGE_CASE_ROWS}
    blank_count = sum(not (row.text or "").strip() for row in rows)
    assert blank_count == (0 if stage is corpus_pipeline.remove_low_quality else 4)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_empty_input(spark, sample_dir, stage):
    assert stage(spark, documents(spark, []), sample_dir).count() == 0
