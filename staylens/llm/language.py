"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton of a language's exemplar text accepts exactly its substrings. Running a text through
it, and restarting at every mismatch, splits the text into longest matches. The number of these phrases,
times the bits per phrase, estimates the cross-entropy; the language with the lowest estimate is predicted.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.chance import random_int_below, ticket
from staylens.llm.blocks import (
    split_into_blocks,
    to_ragged_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from staylens.llm.columns import null_to_empty_string
from staylens.llm.tables import join_on_id
from staylens.plans.joins import lookup_join
from staylens.plans.ordering import top_per_group
from staylens.plans.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
# The automata are broadcast to every executor, so the combined size of all exemplars is capped.
TOTAL_EXEMPLAR_BYTES = 16 << 20
PASSAGE_CHARS = 256
# Chunk size for vectorized parsing. A phrase may cross a chunk boundary.
CHUNK_BYTES = 512
# Number of preceding bytes used to guess a chunk's start state.
WARMUP_BYTES = 96
# Cost of a phrase in bits, in addition to encoding its position in the exemplar.
BITS_PER_PHRASE = 8
PADDING, BLANK = 0, ord(" ")


class SuffixAutomaton(NamedTuple):
    """A language's suffix automaton. `arcs` packs its transitions as int32 (state, byte, next state) triples."""

    lang: str
    exemplar_bytes: int
    arcs: bytes


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase UTF-8 as a ragged array, collapsing each run of ASCII non-letters to one space."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[offsets < len(data)]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, BLANK)[keep_mask], offsets - dropped_before


def build_suffix_automaton(exemplar: bytes) -> np.ndarray:
    """Return the arcs of a text's minimal suffix automaton (Blumer et al., 1985). The root is state 0."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, depth, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], state_link: int, state_depth: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_link.append(state_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for byte in exemplar:
        state, last = last, add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        suffix_link[last] = next_state = transitions[state][byte]
        if depth[next_state] > depth[state] + 1:
            clone = add_state(
                dict(transitions[next_state]), suffix_link[next_state], depth[state] + 1
            )
            suffix_link[last] = suffix_link[next_state] = clone
            while state >= 0 and transitions[state][byte] == next_state:
                transitions[state][byte] = clone
                state = suffix_link[state]
    arcs = [
        (state, byte, target)
        for state, outgoing in enumerate(transitions)
        for byte, target in outgoing.items()
    ]
    return np.array(arcs, np.int32)


def to_chunk_matrix(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a padded matrix with one column per chunk, and each text's column offsets."""
    lengths = np.diff(offsets)
    chunk_counts = -(-lengths // CHUNK_BYTES)
    remaining = np.repeat(lengths, chunk_counts) - CHUNK_BYTES * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    matrix = np.full((len(remaining), CHUNK_BYTES), PADDING, np.uint8)
    matrix[np.arange(CHUNK_BYTES) < remaining[:, None]] = data
    return np.ascontiguousarray(matrix.T), lengths_to_offsets(chunk_counts)


def count_phrases(
    arcs: np.ndarray, chunks: np.ndarray, chunk_offsets: np.ndarray
) -> np.ndarray:
    """Count the longest matches in each text from `to_chunk_matrix`. An unknown byte counts as one phrase.

    Parses that start at different positions converge quickly, so a short warm-up nearly always finds the
    previous chunk's end state. If the guess is wrong, the chunk is reparsed from the correct state.
    """
    source, byte, target = arcs.T
    alphabet = byte[source == 0]
    # Transition table columns: padding, any unknown byte, then the alphabet.
    byte_to_column = np.ones(256, np.int32)
    byte_to_column[PADDING], byte_to_column[alphabet] = 0, np.arange(len(alphabet)) + 2
    width = len(alphabet) + 2
    dead_state = int(target.max()) + 1

    # An entry is twice the next state's offset in the table, plus 1 if a new phrase begins.
    restart = np.full(width, 2 * width * dead_state, np.int32)
    restart[2:] = 2 * width * target[source == 0]
    restart[1:] += 1
    table = np.tile(restart, dead_state + 1)
    table[source * width + byte_to_column[byte]] = 2 * width * target

    def parse_chunks(
        entries: np.ndarray, byte_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phrase_counts = np.zeros_like(entries)
        for byte_row in byte_rows:
            entries = table.take((entries >> 1) + byte_to_column.take(byte_row))
            phrase_counts += entries & 1
        return entries & ~1, phrase_counts

    is_continuation = np.ones(chunk_offsets[-1] + 1, bool)
    is_continuation[chunk_offsets] = False
    warmup_states, _ = parse_chunks(
        np.full(chunk_offsets[-1], restart[0]), chunks[-WARMUP_BYTES:]
    )
    start_states = np.where(is_continuation[:-1], np.roll(warmup_states, 1), restart[0])
    end_states, phrase_counts = parse_chunks(start_states, chunks)

    table_view = table.data
    for chunk in np.flatnonzero(
        is_continuation[:-1] & (start_states != np.roll(end_states, 1))
    ):
        while is_continuation[chunk] and start_states[chunk] != end_states[chunk - 1]:
            entry = start_states[chunk] = int(end_states[chunk - 1])
            num_phrases = 0
            for column in byte_to_column[chunks[:, chunk]].tolist():
                entry = table_view[(entry >> 1) + column]
                num_phrases += entry & 1
            end_states[chunk], phrase_counts[chunk] = entry & ~1, num_phrases
            chunk += 1
    return row_sums(phrase_counts, chunk_offsets)


def _sample_ids_per_language(ids: DataFrame, count: int, seed: int) -> DataFrame:
    """Sample up to `count` doc_ids per `lang`. The 'count' column must hold each language's row count."""
    # Downsample first so that only about twice the sample size is ranked, however large a language is.
    candidates = ids.filter(
        random_int_below(F.col("count"), "thinning", seed, "doc_id") < 2 * count + 100
    ).distinct()
    return top_per_group(
        candidates, ["lang"], [ticket("language", seed, "doc_id")], count
    ).select("doc_id")


def fit_automata(
    labelled: DataFrame,
    sample_documents: int = 2_000,
    exemplar_bytes: int = 1 << 16,
    seed: int = 0,
) -> list[SuffixAutomaton]:
    """Fit an automaton for each `lang` on the `text` of a bounded sample.

    Up to `sample_documents` are sampled per language, and distinct random passages from them form an
    exemplar of up to `exemplar_bytes`, or an equal share of `TOTAL_EXEMPLAR_BYTES` if that is less. Rows without
    a doc_id, a language or any letters are ignored, and empty input returns no automata.
    """
    ids = labelled.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
    lang_counts = materialize(ids.groupBy("lang").count())
    exemplar_bytes = min(
        exemplar_bytes, math.ceil(TOTAL_EXEMPLAR_BYTES / max(lang_counts.count(), 1))
    )
    sampled_ids = _sample_ids_per_language(
        lookup_join(ids, lang_counts, "lang"), sample_documents, seed
    )
    sample = join_on_id(
        labelled.select("doc_id", "lang", "text"), sampled_ids, "left_semi"
    )
    passage_array = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = sample.select("lang", F.explode(passage_array).alias("passage"))
    passages = passages.filter(
        F.col("lang").isNotNull() & F.col("passage").rlike(r"\p{L}")
    ).distinct()
    # Oversample to make up for short passages and punctuation removed by normalization.
    max_passages = 3 * math.ceil(exemplar_bytes / PASSAGE_CHARS)
    passages = top_per_group(
        passages,
        ["lang"],
        [ticket("passage", seed, "passage"), "passage"],
        max_passages,
    )

    def fit_language(rows: pa.Table) -> pa.Table:
        joined_text = " ".join(rows.sort_by("place")["passage"].to_pylist())
        exemplar = normalize_to_bytes(pa.array([joined_text]))[0][
            :exemplar_bytes
        ].tobytes()
        automaton = SuffixAutomaton(
            rows["lang"][0].as_py(),
            len(exemplar),
            build_suffix_automaton(exemplar).tobytes(),
        )
        return pa.Table.from_pylist([automaton._asdict()])

    automata = passages.groupBy("lang").applyInArrow(
        fit_language, "lang string, exemplar_bytes bigint, arcs binary"
    )
    return sorted(SuffixAutomaton(*row) for row in automata.collect())


def _predict(texts: pa.Array, automata: Sequence[SuffixAutomaton]) -> pa.StructArray:
    data, offsets = normalize_to_bytes(texts)
    chunks, chunk_offsets = to_chunk_matrix(data, offsets)
    # Two sentinel rows of infinite cost ensure that a best and a second-best cost always exist.
    bits = np.full((len(automata) + 2, len(texts)), np.inf)
    for row, (_, exemplar_bytes, arcs) in enumerate(automata):
        phrase_counts = count_phrases(
            np.frombuffer(arcs, np.int32).reshape(-1, 3), chunks, chunk_offsets
        )
        bits[row] = phrase_counts * (math.log2(exemplar_bytes) + BITS_PER_PHRASE)
    best, second_best = np.sort(bits, axis=0)[:2]
    is_known = pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & np.isfinite(best)
    languages = pa.array([*(lang for lang, _, _ in automata), UNDETERMINED_LANGUAGE])
    columns = {
        "lang": languages.take(np.where(is_known, bits.argmin(axis=0), len(automata))),
        "score": 1
        - np.divide(best, second_best, out=np.ones(len(texts)), where=is_known),
        "bits_per_byte": pa.array(
            best / np.maximum(np.diff(offsets), 1), mask=~is_known
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def predict_language(
    documents: DataFrame, automata: Sequence[SuffixAutomaton]
) -> Column:
    """Return a struct column of lang, score and bits_per_byte, predicted from each document's full `text`.

    The score, from 0 to 1, is the fraction of bits that the best language saves over the second best; 1 if there
    is only one language. Ties are broken by language name and score 0. Texts that are null or have no letters,
    and all texts if `automata` is empty, get `UNDETERMINED_LANGUAGE` and score 0. Results are deterministic.
    """
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_automata = documents.sparkSession.sparkContext.broadcast(
        list(map(tuple, automata))
    )

    @F.arrow_udf("struct<lang: string, score: double, bits_per_byte: double>")
    def predict(texts: pa.Array) -> pa.Array:
        blocks = split_into_blocks([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [_predict(block["text"], broadcast_automata.value) for block in blocks]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on the result.
    return predict.asNondeterministic()(
        F.make_valid_utf8(null_to_empty_string(documents["text"]))
    )


def filter_identified_language(
    documents: DataFrame, automata: Sequence[SuffixAutomaton], min_score: float = 0.05
) -> DataFrame:
    """Keep documents whose language is confidently identified, overwriting `lang`. Other columns pass through."""
    prediction = predict_language(documents, automata)
    scored = documents.select(F.struct("*").alias("row"), prediction.alias("found"))
    identified = scored.filter(
        (F.col("found.lang") != UNDETERMINED_LANGUAGE)
        & (F.col("found.score") >= min_score)
    )
    return identified.select(
        F.col("row").withField("lang", F.col("found.lang")).alias("row")
    ).select("row.*")
