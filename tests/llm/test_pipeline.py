"""Test the corpus pipeline end to end, and the physical plans of operators that use only Spark built-ins."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import chat, pieces, queries
from staylens.llm.tables import SCHEMAS, read_corpus
from staylens.plans.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_text, write_documents
from tests.support import write_rows


def test_each_stage_applies_its_transformation(spark, crowded):
    def make_text(doc_id):
        return random_text(doc_id, 60, "abcde" if doc_id % 2 else "vwxyz")

    rows = [
        (i, make_text(i), "odd" if i % 2 else "even", f"s{i % 3}", None)
        for i in range(60)
    ]
    # The email address is synthetic test data.
    rows += [
        (60, None, "odd", "s0", None),
        (61, "1234 !!", None, "s0", 7),
        (62, make_text(0) + " zyx", "even", "s0", None),
        (63, make_text(63) + " jo@example.com", None, "s0", None),
        (64, random_text(64, 50_000, "vwxyz"), None, None, None),
        rows[3],
    ]
    docs = crowded("documents", rows)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(stage(spark, docs, ""))
    ids = {
        name: sorted(row.doc_id for row in df.select("doc_id").collect())
        for name, df in stage_outputs.items()
    }

    assert all(
        df.columns == corpus_pipeline.COLUMNS
        for df in list(stage_outputs.values())[:-1]
    )
    assert ids["language_id"] == sorted([*range(60), 3, 62, 63, 64])
    assert ids["near_dedup"] == ids["pii"] == [*range(60), 63, 64]
    assert ids["mix"] == ids["sentencepiece"] and ids["mix"].count(63) == 2
    decoded = pieces.decode(
        docs.where("doc_id = 63"), pieces.load_transducer(spark)
    ).first()
    assert (decoded.lang, decoded.text) == ("odd", make_text(63) + " [EMAIL]")
    assert (
        stage_outputs["pii"].where(F.col("n_chars") == F.length("text")).count() == 62
    )


@pytest.mark.parametrize("name", ["near_dedup", "pii", "mix", "sentencepiece"])
def test_downstream_stages_handle_edge_case_texts_in_isolation(spark, corpus, name):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, corpus(EDGE_CASE_TEXTS), ""
    ).toPandas()
    blank_docs = result[result.doc_id < 3].sort_values("doc_id")
    assert "score" not in result.columns and set(result.doc_id) >= {3, 4, 5, 6}
    if name == "sentencepiece":
        assert blank_docs.n_tokens.tolist()[:2] == [0, 0] and result.round_trip.all()
    else:
        assert blank_docs.text.fillna("null").tolist() == (
            [] if name == "mix" else ["null", *EDGE_CASE_TEXTS[1:3]]
        )


def test_deduplication_stage_matches_duplicate_report(spark, tmp_path):
    # Jaccard similarity to the first text is 0.82 for the second text and 0.99 for the third.
    texts = [random_text(1, 104), random_text(1, 86), random_text(1, 105)]
    write_documents(tmp_path, texts)
    stage_output = corpus_pipeline.drop_near_duplicates(
        spark, read_corpus(spark, str(tmp_path)), ""
    )
    for deduplicated in (
        stage_output,
        queries.text_duplicates(spark, str(tmp_path)).where("kept"),
    ):
        assert {row.doc_id for row in deduplicated.collect()} == {0, 1}


def test_output_column_replaces_passthrough_column_with_same_name(
    spark, corpus, monkeypatch
):
    encoded = pieces.encode(
        corpus(["one"]), pieces.load_transducer(spark), ("token_ids", "score")
    )
    assert encoded.columns == ["score", "token_ids", "n_tokens", "round_trip"]
    assert encoded.first().n_tokens == 1
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        pieces.load_transducer(spark)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write_rows(tmp_path / "documents.parquet", SCHEMAS["documents"], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def formatted_conversations(spark, data_dir):
    return chat.compute_chat_digests(
        chat.format_chats(read_corpus(spark, data_dir, "conversations"))
    )


@pytest.mark.parametrize(
    "query", [formatted_conversations, queries.source_mix, queries.quality_verdicts]
)
def test_built_in_operator_plans_have_no_python_udfs_or_cartesian_products(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
    )
