import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm import plans
from playtally.sources.folders import materialize
from tests.helpers import assert_rows, frame, collect_rows
from tests.llm.helpers import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(random.Random(99), 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    frame(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rng = random.Random(1)
    first, second, third = (generate_text(rng, 40, lines=3) for _ in range(3))
    texts = {
        1: f"Home | Shop | Help\n{first}",
        2: "Too short.",
        3: first,
        4: f"{second}\n{first.splitlines()[1]}",
        5: third,
        6: third.replace("\n", " "),
        7: f"{generate_text(rng, 60)} {BENCHMARK_ITEM}",
        8: second,
    }
    docs = documents(spark, list(texts.items())).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")

    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, folder))
        assert stage_output.dtypes == docs.dtypes
        dropped_by_stage.append(
            set(collect_rows(docs, "doc_id"))
            - set(collect_rows(stage_output, "doc_id"))
        )
        docs = stage_output
    expected_texts = {1: first, 3: "", 4: second, 5: third}
    assert dropped_by_stage == [{(2,)}, set(), {(6,), (8,)}, {(7,)}]
    assert_rows(
        docs, [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    )

    tokenizer = Tokenizer.from_file(plans.tokenizer_path(plans.ENCODING_TOKENIZER))
    expected = [
        (doc_id, np.array(tokenizer.encode(text).ids, "<u4").tobytes())
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [9006, None, None, -1, -1, -1]),
        ("line_dedup", [doc_id for doc_id, _ in make_edge_case_rows()]),
        ("simhash_near_dedup", [9000, 9003, 9005, 9006, 9007, None, -1, -1]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in make_edge_case_rows()]),
        ("bpe_encoding", [doc_id for doc_id, _ in make_edge_case_rows()]),
    ],
)
def test_stage_handles_edge_case_rows(spark, folder, name, staying):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "kept", "removed_lines", "fingerprint"
    )
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, folder))
    assert_rows(result.select("doc_id"), [(doc_id,) for doc_id in staying])
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes
        assert {value for row in collect_rows(result) for value in row[2:]} == {"extra"}


def test_no_documents(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
