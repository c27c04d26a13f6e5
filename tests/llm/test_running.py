"""Test running the operators from the CLI and under executor failures."""

from __future__ import annotations

from pyspark import TaskContext

from flightlake.llm.__main__ import main
from flightlake.llm.repeats import remove_repeats_with_spans
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, write_corpus


def test_cli_writes_parquet_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, "a b", None)])
    output_path = str(tmp_path / "result")
    main(["bpe_round_trip", corpus_dir, output_path])
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "doc_id", "n_tokens"
    ) == [(1, 2)]


def test_task_retry_does_not_create_false_repeats(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 99)),
            (2, generate_text(2, 99)),
            (3, generate_text(2, 99)),
        ],
    )
    result_df = remove_repeats_with_spans(
        docs_df.mapInArrow(fail_on_first_attempt, docs_df.schema)
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept") == [
        (1, generate_text(1, 99).encode()),
        (2, b""),
        (3, b""),
    ]
