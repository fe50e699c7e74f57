import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import random_text, read_parquet_rows


def test_applies_all_stages_and_preserves_clean_documents(
    spark, small_dir, tmp_path, monkeypatch
):
    benchmark_rows = read_parquet_rows(small_dir, "benchmark")
    words = " ".join(
        row["text"]
        for row in read_parquet_rows(small_dir, "documents")
        if row["lang"] == "en"
    ).split()
    clean = [
        " ".join(word for word in words[start::97][:200] if word.isalpha())
        for start in range(12)
    ]
    clean[9] *= 1500
    # The token is a dummy value, not a real secret.
    dirty = [
        clean[0],
        clean[1] + " more",
        f"{clean[10]} {benchmark_rows[0]['text']}",
        f"{clean[11]} token=madeup123",
    ]
    texts = [
        *clean[:10],
        *dirty,
        None,
        "",
        "12345",
        "да нет да нет",
        random_text(40, 1),
    ]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id < 9 else None,
            "n_chars": len(text or ""),
            "fit": 7,
        }
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, rows[2], rows[3] | {"doc_id": None}]),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.Table.from_pylist(benchmark_rows), tmp_path / "benchmark.parquet")

    stage_outputs = {}
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: stage_outputs.setdefault(name, materialize(df, name)),
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))

    def collect_doc_ids(df):
        return {row.doc_id for row in df.collect()}

    assert collect_doc_ids(stage_outputs["language_id"]) == {*range(14), None}
    assert collect_doc_ids(stage_outputs["near_dedup"]) == {*range(10), 12, 13}
    assert (
        collect_doc_ids(stage_outputs["decontamination"])
        == collect_doc_ids(result_df)
        == {*range(10), 13}
    )
    redacted = f"{clean[11]} token=<REDACTED>"
    expected = [*rows[:10], rows[13] | {"text": redacted, "n_chars": len(redacted)}]
    assert [
        row.asDict() for row in sorted(stage_outputs["secret_scan"].collect())
    ] == expected
    assert all(
        stage_outputs[name].columns == list(rows[0])
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_empty_corpus_warns_and_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    with pytest.warns(UserWarning, match="not filtered"):
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_unlabelled_corpus_warns_and_skips_language_filter(spark, table):
    docs_df = table(
        "doc_id long, text string, lang string",
        [(1, "some words", None), (2, "12", None), (3, None, None)],
    )
    with pytest.warns(UserWarning, match="not filtered"):
        assert [
            row.doc_id
            for row in corpus_pipeline.filter_languages(spark, docs_df, "").collect()
        ] == [1]
    with pytest.raises(ValueError, match="teaches en"):
        corpus_pipeline.filter_languages(spark, docs_df, "", wanted=["en"])
