"""End-to-end tests for the corpus pipeline, from documents to packed chunks. All email addresses are synthetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, run
from ledgerloom.files import Folder
from ledgerloom.llm.documents import read_table, step
from ledgerloom.scratch import get_shared_folder
from tests.llm.corpus import generate_text, write_corpus
from tests.llm.test_packing import tokenizer_path


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(n, 60 + 10 * n)) for n in range(40)]
    low_quality = [
        (100 + n, generate_text(n, 60 + 40 * n).upper().replace(" ", "!! "))
        for n in range(10)
    ] + [(110, None), (111, "")]
    benchmark_text = generate_text(500, 30)
    duplicates = [(200, clean[3][1]), (201, clean[39][1] + " more"), clean[5]]
    contaminated_row = (202, f"{generate_text(501, 80)} {benchmark_text}")
    pii_row = (203, f"{generate_text(502, 200)} jo@example.com")
    null_id_row = (None, generate_text(503, 3000))
    labels = [(doc_id, 1, 0) for doc_id, _ in clean] + [
        (doc_id, 0, 0) for doc_id, _ in low_quality
    ]
    folder = write_corpus(
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated_row, pii_row, null_id_row],
        labels,
        [(1, benchmark_text)],
    )

    docs_df = read_table(spark, folder, "documents")
    stage_outputs = []
    for _, apply_stage in PIPELINE_STAGES:
        assert (
            docs_df.dtypes == read_table(spark, folder, "documents").dtypes
            and docs_df.columns == DOCUMENT_COLUMNS
        )
        docs_df = step(
            apply_stage(
                spark, docs_df.withColumns({"spans": lit(1), "_id": lit(1)}), folder
            )
        )
        stage_outputs.append(docs_df.collect())

    ids = [{row.doc_id for row in rows} - {*range(40), None} for rows in stage_outputs]
    assert ids == [{200, 201, 202, 203}, {202, 203}, {203}, {203}, {203}]
    assert [len(rows) for rows in stage_outputs[:4]] == [46, 43, 42, 42]
    texts = dict([*clean, null_id_row, (203, f"{generate_text(502, 200)} [EMAIL]")])
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_outputs[3]} == {
        n: (t, len(t)) for n, t in texts.items()
    }

    tokenizer = Tokenizer.from_file(tokenizer_path())
    scratch_dir = Folder(spark, f"{get_shared_folder(spark)}/ledgerloom")
    initial_table_count = len(scratch_dir.names())
    chunks = sorted(run(spark, folder).collect(), key=lambda chunk: chunk.start)
    assert len(scratch_dir.names()) == initial_table_count + 1
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_tables(spark, tmp_path):
    assert run(spark, write_corpus(tmp_path, [])).collect() == []
