import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridemill.llm import batches, decontamination
from ridemill.scratch import materialize
from tests.builders import make_df, session_settings
from tests.llm.corpus import documents, generate_text


def through_columns(rows, compute, schema):
    return batches.add_text_columns(rows, "text", compute, schema)


def through_map(rows, compute, schema):
    return batches.map_text_batches(
        rows,
        lambda batch_iter: (compute(batch["text"]) for batch in batch_iter),
        schema,
    )


@pytest.mark.parametrize("apply", [through_columns, through_map])
def test_large_partition_is_split_into_small_arrow_batches(spark, apply):
    def measure_buffer_size(texts):
        return {"held": pa.repeat(texts.get_total_buffer_size(), len(texts))}

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    df = spark.range(0, 2_000, 1, 1).select(
        F.expr("rpad(string(id), 10000, 'x') AS text")
    )

    row_count, max_bytes = (
        apply(df, measure_buffer_size, "held long")
        .agg(F.count("*"), F.max("held"))
        .first()
    )

    assert row_count == 2_000
    assert max_bytes <= 2 * batches.BATCH_BYTES


def test_preserves_session_arrow_batch_size(spark):
    with session_settings(spark, {batches.ARROW_BATCH_BYTES_KEY: "12345"}):
        through_map(documents(spark, []), lambda texts: {"text": texts}, "text string")
        assert spark.conf.get(batches.ARROW_BATCH_BYTES_KEY) == "12345"


def test_find_leaks_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    plans = []

    def capture_plan_and_materialize(rows):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return materialize(rows)

    monkeypatch.setattr(decontamination, "materialize", capture_plan_and_materialize)
    benchmark_df = make_df(
        spark,
        "item_id question answer",
        [
            ("a", generate_text(1, 30), generate_text(2, 10)),
            (None, None, generate_text(3, 20)),
        ],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(1, 30)} {generate_text(2, 10)}"),
            (2, generate_text(3, 20)),
            (3, generate_text(4, 50)),
        ],
    )

    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)

    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (1, "a"),
        (2, None),
    ]
    assert (
        max(plan.count("EvalPython") + plan.count("MapInArrow") for plan in plans) == 1
    )
