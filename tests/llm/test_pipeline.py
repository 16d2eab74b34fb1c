"""End-to-end tests that each stage's output carries through to packing. Documents and the email address are synthetic."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanloom.llm.stages import list_stage_results
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_prose,
    records,
    table,
)
from tests.support.results import rows


@pytest.fixture(autouse=True)
def trained_once(monkeypatch, tagger, tokenizer_dir):
    monkeypatch.setattr(corpus_pipeline, "fit_standard_tagger", lambda: tagger)


def write_tables(spark, output_dir, docs_df, labels=(), items=()) -> str:
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", enumerate(items)).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def read_stage_result(workspace, stage: str):
    (result,) = list_stage_results(workspace, stage)
    return result.read()


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, workspace, work_dir, monkeypatch
):
    rng = Random(1)
    benchmark_item = generate_prose(rng, 4)
    clean = [generate_prose(rng, 20) for _ in range(60)]
    low_quality = [
        generate_prose(rng, 20).upper().replace(" ", "!! ") for _ in range(20)
    ]
    injected = [
        clean[0],
        clean[1] + " More.",
        f"{generate_prose(rng, 90)} {benchmark_item}",
        generate_prose(rng, 20) + " Ask a@example.com now.",
    ]
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in range(0, 80, 2)]
    docs_df = documents(spark, clean + low_quality + injected).withColumn(
        "n_chars", F.length("text")
    )
    input_dir = write_tables(spark, tmp_path, docs_df, labels, [benchmark_item])
    pieces = records(
        corpus_pipeline.run(spark, input_dir, work_dir=work_dir, keep_stages=True)
    )

    stage_outputs = {
        name: records(read_stage_result(workspace, name))
        for name, _ in corpus_pipeline.STAGES
    }
    retained_ids = [
        sorted({row["doc_id"] for row in result}) for result in stage_outputs.values()
    ]
    assert retained_ids == [
        [*range(60), *injected_ids]
        for injected_ids in ([80, 81, 82, 83], [82, 83], [83], [83], [83])
    ]
    *unchanged, redacted = stage_outputs["pii"]
    assert [row["text"] for row in unchanged] == clean
    assert redacted["text"].endswith("Ask <EMAIL> now.") and redacted["n_chars"] == len(
        redacted["text"]
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in stage_outputs]
    )
    assert records(corpus_pipeline.run(spark, input_dir, work_dir=work_dir)) == pieces


def test_edge_case_rows_and_extra_columns_pass_through(
    spark, tmp_path, workspace, work_dir
):
    edge_case_df = make_edge_case_documents(
        spark, "matches", "spans", "component_id", "quality"
    ).withColumn("n_chars", F.lit(0))
    input_dir = write_tables(spark, tmp_path, edge_case_df, [(3, None, None)])
    pieces_df = corpus_pipeline.run(
        spark, input_dir, work_dir=work_dir, keep_stages=True
    )
    redacted_df = read_stage_result(workspace, "pii")
    assert redacted_df.columns == edge_case_df.columns
    assert rows(redacted_df, "doc_id", "spans") == [
        (doc_id, "extra") for doc_id in (3, 5, 6, 7, None)
    ]
    assert rows(pieces_df.select("doc_id").distinct()) == [
        (3,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [3, 3, 4, 5, 6, 7, None]),
        ("near_duplicates", [0, 1, 2, 3, 5, 6, 7, None]),
        ("decontamination", [0, 1, 2, 3, 3, 4, 5, 7, None]),
        ("pii", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
        ("packing", [0, 1, 2, 3, 3, 4, 5, 6, 7, None]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, kept):
    edge_case_df = make_edge_case_documents(spark, "digest", "start", "id")
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark,
        edge_case_df,
        write_tables(spark, tmp_path, edge_case_df, items=["long text"]),
    )
    if name == "packing":
        result_df = result_df.filter(F.col("start") == 0)
    else:
        assert result_df.dtypes == edge_case_df.dtypes
    assert [row["doc_id"] for row in records(result_df)] == kept


def test_run_resumes_only_on_unchanged_input_and_deletes_only_its_own_checkpoints(
    spark, tmp_path, work_dir, monkeypatch
):
    calls, failing_stages = [], {"c"}

    def make_stage(name: str):
        def apply(_spark, df, _input_dir):
            calls.append(name)
            if name in failing_stages:
                raise InterruptedError
            return df.withColumn("text", F.concat("text", F.lit(name)))

        return name, apply

    def run() -> tuple[list, str]:
        calls.clear()
        return rows(
            corpus_pipeline.run(spark, input_dir, work_dir=work_dir), "text"
        ), "".join(calls)

    def list_checkpoints() -> str:
        return "".join(sorted(path.parent.name for path in Path(work_dir).glob("*/*")))

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    input_dir = write_tables(spark, tmp_path / "tables", documents(spark, ["1"]))
    with pytest.raises(InterruptedError):
        run()
    assert list_checkpoints() == "b"
    failing_stages.clear()
    assert (run(), run(), list_checkpoints()) == (
        ([("1abc",)], "c"),
        ([("1abc",)], ""),
        "bc",
    )
    documents(spark, ["2"]).write.mode("overwrite").parquet(
        f"{input_dir}/documents.parquet"
    )
    assert (run(), list_checkpoints()) == (([("2abc",)], "abc"), "bcc")
    table(spark, "item_id long, text string", [(1, "new")]).write.mode(
        "append"
    ).parquet(f"{input_dir}/benchmark.parquet")
    assert run()[1] == "abc"
    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "ac")))
    assert run() == ([("2ac",)], "ac")
