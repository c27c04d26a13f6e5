"""Test each corpus pipeline stage on documents with injected data quality issues."""

from __future__ import annotations

import corpus_pipeline
from flightlake.llm.corpus import read_corpus
from flightlake.llm.frames import checkpoint_frame
from flightlake.llm.tokens import pack_ids
from tests.llm.corpora import SYLLABLES, generate_text, write_corpus
from tests.llm.test_packing import assert_well_packed
from tests.llm.test_token_files import reference_token_ids

# Synthetic term used only for testing.
TOXIC_TERM = "zorgblat"


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    langs = list(SYLLABLES)
    clean = [(n, generate_text(n, 400, langs[n % 3]), langs[n % 3]) for n in range(120)]
    clean += [
        (120, generate_text(120, 50_000), None),
        (None, generate_text(121, 400), "aa"),
    ]
    toxic = [
        (n, f"{generate_text(n, 9)} {TOXIC_TERM} {generate_text(9 * n, 9)}", "aa")
        for n in range(200, 230)
    ]
    non_alphabetic = [(300, None, "aa"), (301, "", None), (302, "12 + 34", "bb")]
    duplicates = [
        (400, clean[0][1].upper(), "aa"),
        (401, clean[120][1] + " ka", "aa"),
        clean[5],
    ]
    passage = f"|{generate_text(9000, 60)}|"
    overlapping = [
        (n, f"{generate_text(n, 300)} {n}{passage}", "aa") for n in (500, 501)
    ]
    overlapping.append((502, passage, "aa"))
    labels = [
        *((row[0], 0) for row in clean),
        *((row[0], 1) for row in toxic),
        (300, None),
    ]
    corpus_dir = write_corpus(
        tmp_path, clean + toxic + non_alphabetic + duplicates + overlapping, labels
    )

    conflicting_columns = (
        "score",
        "spans",
        "lang_pred",
        "key",
        "row",
        "kept",
        "ids",
        "offset",
    )
    docs_df = read_corpus(spark, corpus_dir).selectExpr(
        "*", *(f"7 AS `{name}`" for name in conflicting_columns)
    )
    remaining = clean + toxic + non_alphabetic + duplicates + overlapping
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_by_stage = toxic, non_alphabetic, duplicates, overlapping[2:]
    for (name, stage), dropped in zip(filter_stages, dropped_by_stage, strict=True):
        result_df = checkpoint_frame(stage(spark, docs_df, corpus_dir))
        for row in dropped:
            remaining.remove(row)
        rows = result_df.collect()
        assert result_df.dtypes == docs_df.dtypes and {row[5:] for row in rows} == {
            (7,) * len(conflicting_columns)
        }
        assert sorted(str(row.doc_id) for row in rows) == sorted(
            str(r[0]) for r in remaining
        ), name
        docs_df = result_df

    texts = {doc_id: text.replace(passage, "") for doc_id, text, _ in remaining}
    assert {row.doc_id: (row.text, row.n_chars) for row in rows} == {
        doc_id: (text, len(text)) for doc_id, text in texts.items()
    }

    chunks = pack_stage(spark, docs_df, corpus_dir).orderBy("piece").collect()
    assert_well_packed(chunks, 1024)
    for doc_id, ids in zip(
        texts, reference_token_ids("byte_bpe_50k.json", texts.values()), strict=True
    ):
        assert b"".join(row.ids for row in chunks if row.doc_id == doc_id) == pack_ids(
            [*ids, 2]
        )


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(result_df.columns)
    assert result_df.collect() == []
