"""Lexicon-based toxicity scoring, using Aho-Corasick matching on normalized text.

The weights of all matches are summed and normalized by text length. Matches inside an exception
phrase are ignored. The lexicon can be written by hand or learned from labelled texts.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, xxhash64

from sensorlake.llm.corpus import (
    limit_arrow_batch_size,
    make_row_udf,
    to_valid_text,
    values,
)
from sensorlake.llm.folding import normalize_clauses, normalize_words
from sensorlake.session import materialize

# Benign phrases that contain an abusive word and would otherwise be false positives.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)
STEM_WILDCARD = "*"

# Weight per unit of length: the baseline for every text, and the target for a typical toxic text.
_BACKGROUND, _TYPICALLY_TOXIC = 0.02, 3.0
_WORDS_PER_UNIT = 100
_STEM_LETTERS = 5
_ALL_DOCUMENTS = ""
_COUNTS_SCHEMA = "term string, toxic long, clean long"
_MAX_TERMS_PER_BATCH = 150_000
_FIT_STEPS = 5


class TermMatcher:
    """Matches terms as whole words or phrases, or as word prefixes if they end in ``*``.

    A phrase only matches across punctuation that it contains itself, so "trash can" does not match
    "Trash. Can you go?".
    """

    def __init__(
        self, terms: Iterable[str], exceptions: Iterable[str] = EXCEPTION_PHRASES
    ):
        self._automaton = ahocorasick.Automaton()
        for term_id, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if clauses := normalize_clauses(phrase):
                pattern = (
                    _join_clauses(clauses).rstrip()
                    if phrase.endswith(STEM_WILDCARD)
                    else _join_clauses(clauses)
                )
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def densities(self, text: str) -> list[tuple[int, float]]:
        """Return the index of each matched term and its match count per unit of length."""
        clauses = normalize_clauses(text)
        matches: list[tuple[int, int]] = []
        exception_start = exception_end = -1
        # Matches are ordered by end position, longest first on ties.
        for end, (term_id, length) in (
            self._automaton.iter(_join_clauses(clauses)) if self._automaton else ()
        ):
            start = end - length
            if term_id is None:
                exception_start, exception_end = start, end
                while matches and matches[-1][0] >= start:
                    matches.pop()
            elif not (exception_start <= start and end <= exception_end):
                matches.append((start, term_id))
        length_units = 1 + sum(map(len, clauses)) / _WORDS_PER_UNIT
        return [
            (term_id, count / length_units)
            for term_id, count in Counter(term_id for _, term_id in matches).items()
        ]


def _join_clauses(clauses: list[list[str]]) -> str:
    return f" {' . '.join(map(' '.join, clauses))} "


def toxicity(
    lexicon: Mapping[str, float], exceptions: Iterable[str] = EXCEPTION_PHRASES
) -> Column:
    """Return a column that scores the toxicity of ``text`` from 0 to 1. Weights must be non-negative.

    The score is ``1 - exp(-d)``, where ``d`` is the total match weight per 100 words, smoothed by adding
    100 words to every text's length. A text without matches, including a null or empty one, scores 0.02.
    """
    matcher = TermMatcher(lexicon, exceptions)
    weights = list(lexicon.values())

    def score_text(text: str) -> float:
        return -math.expm1(
            -_BACKGROUND
            - sum(
                weights[term_id] * density
                for term_id, density in matcher.densities(text)
            )
        )

    return make_row_udf(score_text, "double")(to_valid_text())


def score_toxicity(
    docs: DataFrame,
    lexicon: Mapping[str, float],
    exceptions: Iterable[str] = EXCEPTION_PHRASES,
) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` for every row, including duplicates, without a shuffle."""
    return limit_arrow_batch_size(docs).select(
        "doc_id", toxicity(lexicon, exceptions).alias("score")
    )


def learn_lexicon(
    examples: DataFrame,
    *,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_fit_rows: int = 30_000,
) -> dict[str, float]:
    """Learn a weighted lexicon of the words and stems that predict toxicity.

    Terms are selected by document frequency over all deduplicated examples. The weights of all selected
    terms are then fitted jointly, so a word that only co-occurs with toxic terms gets a low weight.

    Args:
        examples: Rows with ``text`` and a ``toxic`` label (0/1 or boolean). Unlabelled rows are ignored.
            The lexicon is empty unless both classes are present.
        max_fit_rows: Maximum number of examples sampled to fit the weights.
    """
    examples = (
        limit_arrow_batch_size(examples)
        .select(to_valid_text().alias("text"), col("toxic").cast("boolean"))
        .dropna()
    )
    counts_df = materialize(
        examples.distinct()
        .mapInArrow(_count_document_frequencies, _COUNTS_SCHEMA)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic > 1")
    )
    class_totals = (
        counts_df.filter(col("term") == _ALL_DOCUMENTS)
        .agg(F.sum("toxic"), F.sum("clean"))
        .first()
    )
    if not all(class_totals):
        return {}
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    sample_df = examples.filter(sample_key <= max_fit_rows / sum(class_totals))
    # Terms absent from the sampled toxic texts get zero weight and affect no other weight, so skip collecting them.
    toxic_terms_df = (
        sample_df.filter("toxic")
        .mapInArrow(_count_document_frequencies, _COUNTS_SCHEMA)
        .select("term")
        .distinct()
    )
    terms = _select_predictive_terms(
        counts_df.join(toxic_terms_df, "term", "left_semi"),
        class_totals[0] / sum(class_totals),
    )
    densities_udf = make_row_udf(
        TermMatcher(terms, exceptions).densities,
        "array<struct<term: int, density: double>>",
    )
    training_df = (
        sample_df.select(
            sample_key.alias("draw"), "toxic", densities_udf("text").alias("found")
        )
        .distinct()
        .orderBy("draw", "toxic")
        .limit(max_fit_rows)
    )
    weights = _fit_weights(training_df.toArrow(), len(terms))
    return {
        term: weight
        for term, weight in zip(terms, weights.tolist())
        if weight > _BACKGROUND
    }


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial toxic and clean document counts for each word and stem, in batches of bounded size."""
    toxic_counts, clean_counts = Counter(), Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        for is_toxic, counter in ((1, toxic_counts), (0, clean_counts)):
            terms = pa.array(list(counter), pa.string())
            counts = np.fromiter(counter.values(), np.int64)
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": counts * is_toxic,
                    "clean": counts * (1 - is_toxic),
                }
            )
            counter.clear()

    for batch in batches:
        for text, is_toxic in zip(*map(values, batch.columns)):
            words = set(normalize_words(text))
            stems = {
                word[:_STEM_LETTERS] + STEM_WILDCARD
                for word in words
                if len(word) >= _STEM_LETTERS
            }
            (toxic_counts if is_toxic else clean_counts).update(
                [_ALL_DOCUMENTS, *words, *stems]
            )
            if len(toxic_counts) + len(clean_counts) > _MAX_TERMS_PER_BATCH:
                yield from flush()
    yield from flush()


def _select_predictive_terms(counts: DataFrame, base_rate: float) -> list[str]:
    """Return terms whose toxic rate is at least halfway from the base rate to 1, most significant first."""
    doc_count = col("toxic") + col("clean")
    significance = (col("toxic") - base_rate * doc_count) / sqrt(doc_count)
    predictive_df = counts.filter(col("toxic") >= doc_count * (1 + base_rate) / 2)
    return [
        row.term
        for row in predictive_df.orderBy(significance.desc(), "term")
        .select("term")
        .collect()
    ]


def _fit_weights(sample: pa.Table, num_terms: int) -> np.ndarray:
    """Fit term weights by expectation maximisation, targeting the same total match weight in every toxic text.

    Each toxic text is attributed to its terms in proportion to their weights, and a term's new weight
    is its attribution per match. Add-one smoothing shrinks the weights of rare terms, and early
    stopping keeps them from overfitting individual texts.
    """
    matches = sample["found"].combine_chunks()
    row_ids = matches.value_parent_indices().to_numpy()
    term_ids, densities = (field.to_numpy() for field in matches.flatten().flatten())
    is_toxic = sample["toxic"].to_numpy()
    exposure = np.bincount(term_ids, densities, num_terms) + 1
    weights = np.ones(num_terms)
    for _ in range(_FIT_STEPS):
        contributions = weights[term_ids] * densities
        row_scales = (
            _TYPICALLY_TOXIC
            * is_toxic
            / (_BACKGROUND + np.bincount(row_ids, contributions, len(is_toxic)))
        )
        weights = (
            np.bincount(term_ids, contributions * row_scales[row_ids], num_terms)
            / exposure
        )
    return weights
