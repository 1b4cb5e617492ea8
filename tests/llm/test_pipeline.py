"""End-to-end tests that every corpus pipeline stage is reflected in the final mix."""

import pyarrow as pa

import corpus_pipeline
from quireflow.llm.bpe import TrieCodec
from quireflow.llm.secret_scan import PLACEHOLDER
from quireflow.llm.vocabulary import load_vocabulary
from quireflow.storage import materialize
from tests.llm.corpora import (
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    write_documents,
    to_tuples,
)


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: random_text(doc_id, 80) for doc_id in range(20)}
    rows = [
        *clean_texts.items(),
        *[
            (doc_id, f"{random_text(doc_id, 50)}\nAccept our cookies")
            for doc_id in range(20, 30)
        ],
        (30, clean_texts[0]),
        (31, replace_words(clean_texts[1], 1, 1)),
        (32, "too short"),
        (33, f"{random_text(33, 10)} " * 6),
        # Fake credential, for testing only.
        (34, f"{random_text(34, 40)} password=madeup123"),
        *[(doc_id, text) for doc_id, text, _ in edge_case_rows()],
    ]
    result = to_tuples(
        corpus_pipeline.run(spark, write_documents(tmp_path, rows)).select(
            "doc_id", "token_ids"
        )
    )
    texts = (
        TrieCodec(load_vocabulary())
        .decode(pa.array([ids for _, ids in result]))
        .to_pylist()
    )

    # With a single source, mixing samples every document exactly once.
    expected = {
        *clean_texts.items(),
        *[(doc_id, random_text(doc_id, 50)) for doc_id in range(20, 30)],
        (34, f"{random_text(34, 40)} {PLACEHOLDER}"),
        *[
            (doc_id, text)
            for doc_id, text, _ in edge_case_rows()
            if len((text or "").split()) >= 20
        ],
    }
    assert len(result) == len(expected)
    assert {(doc_id, text) for (doc_id, _), text in zip(result, texts)} == expected


def test_stages_preserve_schema_on_empty_input(spark):
    docs = original = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = materialize(stage(spark, docs, ""), "stage")
    assert docs.select("doc_id", "token_ids", "n_tokens").collect() == []
