"""Test the transducer tokenizer against the SentencePiece library, and the encode/decode round trip."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from staylens.llm import pieces, queries
from staylens.llm.tables import read_corpus
from staylens.llm.transducer import (
    make_arc_weight_fn,
    compile_model,
    shortest_path,
    shortest_paths,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_text

MODEL = (Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL).read_bytes()
MACHINE = compile_model(MODEL)
LIBRARY = SentencePieceProcessor(model_proto=MODEL)
WEIGHT = make_arc_weight_fn(MACHINE)
RUNS = st.text(" ▁\na=", max_size=20)
FRAGMENTS = st.sampled_from(sorted(MACHINE.merge_ranks)) | st.text(max_size=3) | RUNS


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), min_size=1, max_size=20))
def test_token_ids_match_sentencepiece(texts):
    assert pieces.encode_texts(
        MACHINE, pa.array(texts), WEIGHT
    ).to_pylist() == LIBRARY.encode(texts)


def test_batched_shortest_paths_match_single_text_search():
    rng = random.Random(1)
    vocab = sorted(MACHINE.merge_ranks)
    texts = [
        "".join(rng.choices(vocab, k=4)) + rng.choice(["", "①"]) for _ in range(2000)
    ]
    ids, offsets = shortest_paths(MACHINE, texts, WEIGHT)
    expected = [shortest_path(MACHINE, text, WEIGHT) for text in texts]
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


def test_unigram_model_selects_most_likely_segmentation():
    # Build a unigram model from the public vocabulary, with random scores and extra whitespace removal.
    model = ModelProto.FromString(MODEL)
    rng = random.Random(2)
    model.trainer_spec.model_type, model.normalizer_spec.remove_extra_whitespaces = (
        TrainerSpec.UNIGRAM,
        True,
    )
    for piece in model.pieces[259:]:
        piece.score = -rng.uniform(3, 15)
    transducer = compile_model(model.SerializeToString())
    texts = [
        "  wide   gaps ①  ",
        " ",
        "internationalization" * 5,
        *(random_text(seed, 8) for seed in range(40)),
    ]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert (
        pieces.encode_texts(
            transducer, pa.array(texts), make_arc_weight_fn(transducer)
        ).to_pylist()
        == expected
    )


def test_rejects_model_without_byte_fallback():
    model = ModelProto.FromString(MODEL)
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        compile_model(model.SerializeToString())


def test_sample_matches_sentencepiece(spark, sample_dir):
    encoded = collect_by_id(queries.piece_encodings(spark, sample_dir))
    for document in read_corpus(spark, sample_dir).collect():
        ids = LIBRARY.encode(document.text)
        assert encoded[document.doc_id][1:] == (ids, len(ids), True)


def test_edge_case_and_long_texts_round_trip(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s><unk>",
        " " * 5000,
        "a" * 100_000,
        random_text(3, 200_000),
        "lost▁mark",
    ]
    rows = collect_by_id(pieces.decode(pieces.encode(corpus(texts), MACHINE), MACHINE))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == LIBRARY.encode(text or "")
        assert rows[doc_id].text == (text or "").replace("▁", " ")
        assert rows[doc_id].round_trip == (text != "lost▁mark")


def test_invalid_token_ids_decode_without_error(table):
    df = table(
        "n int, token_ids array<int>",
        [(0, None), (1, [1, 2]), (2, [None, 99_999]), (3, [3 + 0xFF])],
    )
    assert [row.text for row in pieces.decode(df, MACHINE).sort("n").collect()] == [
        "",
        "",
        "⁇  ⁇ ",
        "�",
    ]


def test_duplicate_rows_and_empty_table(corpus):
    base_df = corpus(["twice"])
    first, second = pieces.encode(base_df.union(base_df), MACHINE).collect()
    assert first == second and pieces.encode(corpus([]), MACHINE).count() == 0
