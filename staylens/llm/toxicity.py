"""A toxicity classifier trained to be invariant to the identity terms in a text.

Identity terms correlate with abuse in labelled data, so a plain classifier flags "my neighbours are Muslims".
Here every labelled sentence with such a term is paired with counterfactuals that name other groups, and any
logit gap is penalised (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression on the words and word prefixes associated with toxic texts, each scaled by
its log-count ratio (Wang and Manning, 2012). A pair is encoded as the difference of its feature vectors, once
with each label. The loss for a logit gap d is then 2 log cosh(d / 2), a smooth absolute value, so Spark ML can
fit the whole objective on all labelled rows.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.llm.blocks import map_blocks, lengths_to_offsets, select_sanitized_text
from staylens.plans.arrays import as_sparse_vectors
from staylens.plans.descent import sigmoid
from staylens.plans.scratch import materialize
from staylens.plans.sizing import partition_for_training
from staylens.sources import files

TOXICITY_THRESHOLD = 0.3
PREFIX_LENGTHS = (3, 4, 5, 6)
# Pseudo-count added to a text's word count to smooth term frequencies in short texts.
PRIOR_WORDS = 50
# Minimum G statistic for a term to be selected, corresponding to p = 0.01.
MIN_EVIDENCE = 6.63
# The intercept is an explicit feature so that pair differences can omit it. A large value makes its
# regularisation negligible.
INTERCEPT_VALUE = 10.0

# Groups of identity terms that are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman", "boy", "girl", "jew", "immigrant", "refugee"),
    (
        "men",
        "women",
        "boys",
        "girls",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "gays",
        "lesbians",
        "africans",
        "asians",
        "europeans",
        "arabs",
        "mexicans",
        "americans",
        "immigrants",
        "refugees",
    ),
    (
        "male",
        "female",
        "transgender",
        "nonbinary",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "straight",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "catholic",
        "black",
        "white",
        "african",
        "asian",
        "european",
        "arab",
        "latino",
        "mexican",
        "indian",
        "chinese",
        "american",
        "deaf",
        "blind",
        "disabled",
        "elderly",
    ),
    (
        "männer",
        "frauen",
        "muslime",
        "christen",
        "juden",
        "schwule",
        "lesben",
        "ausländer",
        "flüchtlinge",
    ),
    (
        "hommes",
        "femmes",
        "musulmans",
        "chrétiens",
        "juifs",
        "homosexuels",
        "noirs",
        "arabes",
        "immigrés",
    ),
    (
        "hombres",
        "mujeres",
        "musulmanes",
        "cristianos",
        "judíos",
        "homosexuales",
        "gitanos",
        "inmigrantes",
    ),
)


def _extract_words_and_prefixes(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's row index and dictionary code, and the full word and prefixes for each code.

    Words are lower-cased runs of letters. Prefixes are marked with a trailing `*`.
    """
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    )
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).cast(pa.string()).dictionary_encode()
    words = encoded.dictionary
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()

    def extract_prefixes(length: int) -> pa.Array:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        return pc.if_else(word_lengths >= length, prefixes, None)

    rows = tokens.value_parent_indices().to_numpy()[is_word]
    return (
        rows,
        encoded.indices.to_numpy(),
        [words, *map(extract_prefixes, PREFIX_LENGTHS)],
    )


def _count_document_frequencies(block: pa.RecordBatch) -> dict:
    """Count each term's document frequency in a block, overall and among toxic texts."""
    rows, codes, word_forms = _extract_words_and_prefixes(block["text"])
    encoded = pa.concat_arrays(word_forms).dictionary_encode()
    term_ids = (
        encoded.indices.fill_null(-1)
        .to_numpy()
        .astype(np.int64)
        .reshape(len(word_forms), -1)[:, codes]
    )
    term_row_keys = np.sort((term_ids * len(block) + rows)[term_ids >= 0])
    term, row = np.divmod(
        term_row_keys[np.diff(term_row_keys, prepend=-1) > 0], len(block)
    )
    toxic_counts = np.bincount(
        term[block["toxic"].to_numpy()[row] == 1], minlength=len(encoded.dictionary)
    )
    return {
        "term": encoded.dictionary,
        "texts": np.bincount(term),
        "toxic": toxic_counts,
    }


def _select_toxic_terms(
    labelled: DataFrame, toxic_rate: float, max_terms: int
) -> pa.Table:
    """Select the terms most significantly over-represented in toxic texts, with their log-count `ratio`.

    `toxic_rate` is the fraction of all texts that are toxic.
    """
    counts = map_blocks(
        labelled, _count_document_frequencies, "term string, texts bigint, toxic bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = F.col("texts")
    classes = (
        (F.col("toxic"), toxic_rate),
        (doc_freq - F.col("toxic"), 1 - toxic_rate),
    )
    g_stat = sum(
        2 * count * F.log(F.greatest(count, F.lit(1)) / (doc_freq * prior))
        for count, prior in classes
    )
    log_toxic, log_clean = (F.log(count / prior + 2) for count, prior in classes)
    scored = counts.select(
        "term", (log_toxic - log_clean).alias("ratio"), g_stat.alias("evidence")
    )
    significant = scored.filter(
        (F.col("ratio") > 0) & (F.col("evidence") >= MIN_EVIDENCE)
    )
    return significant.orderBy(F.desc("evidence"), "term").limit(max_terms).toArrow()


def _extract_features(
    texts: pa.Array, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as sorted row, term index and value arrays.

    Each value is the square root of the term's smoothed frequency in the text.
    """
    rows, codes, word_forms = _extract_words_and_prefixes(texts)
    term_ids = pc.index_in(pa.concat_arrays(word_forms), terms).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(len(word_forms), -1)[:, codes]
    num_features = len(terms) + 1
    flat_indices, counts = np.unique(
        (rows * num_features + term_ids)[term_ids >= 0], return_counts=True
    )
    row, term = np.divmod(flat_indices, num_features)
    return (
        row,
        term,
        np.sqrt(counts * PRIOR_WORDS / (np.bincount(rows)[row] + PRIOR_WORDS)),
    )


class IdentityTermSwapper:
    """Generates counterfactual sentences from groups of interchangeable lower-case identity terms."""

    def __init__(
        self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS, swaps: int = 3
    ):
        self.swaps = swaps
        self.others = {
            term: sorted(set(group) - {term}) for group in groups for term in group
        }
        if not self.others or not all(self.others.values()):
            raise ValueError("Every group of identity terms needs at least two.")
        self.pattern = rf"\b(?:{'|'.join(map(re.escape, self.others))})\b"

    def _swapped(self, sentence: str, seed: int) -> str:
        return re.sub(
            self.pattern,
            lambda match: (choices := self.others[match[0]])[seed % len(choices)],
            sentence,
        )

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield up to `swaps` (original, counterfactual) pairs per lower-cased sentence with an identity term."""
        for sentence in dict.fromkeys(re.split(r"[.!?\n]+", text.lower())):
            if re.search(self.pattern, sentence):
                seed = zlib.crc32(sentence.encode())
                counterfactuals = dict.fromkeys(
                    self._swapped(sentence, seed + i) for i in range(self.swaps)
                )
                yield from (
                    (sentence, counterfactual) for counterfactual in counterfactuals
                )


def _build_training_rows(
    block: pa.RecordBatch,
    terms: pa.Array,
    swapper: IdentityTermSwapper,
    strength: float,
) -> dict:
    """Build one row per text and two per counterfactual pair. A text's pair weights sum to `strength`.

    The first pair is an empty placeholder. It does not affect the gradient, but keeps the intercept column
    from being constant, in which case Spark ML would drop it.
    """
    pairs = [("", "", float(len(block)))]
    for text in block["text"].to_pylist() if strength else ():
        text_pairs = list(swapper.pairs(text))
        pairs += [(*pair, strength / len(text_pairs)) for pair in text_pairs]
    originals, counterfactuals, weights = zip(*pairs, strict=True)

    doc_rows = np.arange(len(block))
    num_features = len(terms) + 1
    entries = [
        _extract_features(block["text"], terms),
        (doc_rows, np.full(len(block), len(terms)), np.ones(len(block))),
    ]
    for sentences, sign in ((originals, 1), (counterfactuals, -1)):
        row, term, value = _extract_features(pa.array(sentences), terms)
        entries += [
            (len(block) + 2 * row + label, term, sign * value) for label in (0, 1)
        ]
    row, term, value = map(np.concatenate, zip(*entries, strict=True))
    flat_indices, inverse = np.unique(row * num_features + term, return_inverse=True)
    value = np.bincount(inverse, value)
    row, term = np.divmod(flat_indices[value != 0], num_features)
    offsets = lengths_to_offsets(
        np.bincount(row, minlength=len(block) + 2 * len(pairs))
    )
    return {
        "label": np.append(block["toxic"], np.tile([0.0, 1.0], len(pairs))),
        "weight": np.append(np.ones(len(block)), np.repeat(weights, 2)),
        "features": as_sparse_vectors(num_features, offsets, term, value[value != 0]),
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model: the vocabulary, one weight per term and the intercept."""

    terms: list[str]
    weights: list[float]
    intercept: float

    def score(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return doc_id, score (0 to 1, over the full text) and predicted (1 if score >= `threshold`) per row.

        Null and empty texts are scored from the intercept alone, and identical texts get identical scores.
        Rows are scored independently, even with null or duplicate ids. Other columns are ignored, empty input
        returns no rows, and no shuffle is required.
        """
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)
        intercept = self.intercept

        def score_block(block: pa.RecordBatch) -> dict:
            row, term, value = _extract_features(block["text"], terms)
            logits = intercept + np.bincount(row, value * weights[term], len(block))
            return {"doc_id": block["doc_id"], "score": sigmoid(logits)}

        texts = select_sanitized_text(
            documents, F.col("doc_id").cast("long").alias("doc_id")
        )
        scored = map_blocks(texts, score_block, "doc_id bigint, score double")
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**files.read_json(spark, path))


def fit_toxicity(
    labelled: DataFrame,
    strength: float = 4.0,
    swapper: IdentityTermSwapper | None = None,
    reg_param: float = 1e-4,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Train a classifier for `toxic` (0 or 1) on the full `text` of every row. Scans the input three times.

    `strength` is the weight of a text's counterfactual pairs relative to its label; 0 gives a plain classifier.
    `max_terms` caps the vocabulary size. Terms are selected from counts over all rows, with ties broken
    alphabetically. Rows with a null or invalid label are ignored, null texts are treated as empty, and rows
    are not deduplicated. If no term separates the classes, as with empty or single-class input, the model
    predicts the base rate for every text.
    """
    texts = select_sanitized_text(
        labelled.filter(F.col("toxic").isin(0, 1)),
        F.col("toxic").cast("int").alias("toxic"),
    )
    total_count, toxic_count = texts.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    # Smooth with one pseudo-observation of 0.1 to keep the rate strictly between 0 and 1.
    toxic_rate = (toxic_count + 0.1) / (total_count + 1)
    vocabulary = _select_toxic_terms(texts, toxic_rate, max_terms)
    if not len(vocabulary):
        return ToxicityModel([], [], math.log(toxic_rate / (1 - toxic_rate)))

    terms = vocabulary["term"].combine_chunks()
    build_rows = partial(
        _build_training_rows,
        terms=terms,
        swapper=swapper or IdentityTermSwapper(),
        strength=strength,
    )
    schema = StructType.fromDDL("label double, weight double").add("rates", VectorUDT())
    examples = materialize(map_blocks(texts, build_rows, schema))
    # Unscaled values are repetitive and compress well, so scaling is applied on read.
    scales = Vectors.dense(np.append(vocabulary["ratio"], INTERCEPT_VALUE))
    scaled = ElementwiseProduct(
        scalingVec=scales, inputCol="rates", outputCol="features"
    ).transform(examples)
    # Spark ML averages the loss over the total sample weight, whereas `reg_param` is defined per text.
    weight_per_text = examples.agg(F.sum("weight")).first()[0] / total_count
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=reg_param / weight_per_text,
        tol=1e-7,
    )
    *weights, intercept = estimator.fit(
        partition_for_training(scaled)
    ).coefficients.toArray()
    weights = (weights * vocabulary["ratio"].to_numpy()).tolist()
    return ToxicityModel(terms.to_pylist(), weights, float(intercept * INTERCEPT_VALUE))
