"""Score text toxicity using fuzzy matches against a lexicon of abusive terms and their context.

The lexicon is learned from labelled texts. A Levenshtein automaton matches its terms and their
misspellings. A context window around each hit distinguishes direct use from quoted or reported
speech, and a logistic regression maps each text's features to a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, exp, greatest, xxhash64

from chartlake.llm.batches import (
    build_list_array,
    map_texts,
    matrix_to_list_array,
    iter_slices,
)
from chartlake.llm.lexicon import NO_TERM, TermMatcher
from chartlake.llm.tokens import Tokens
from chartlake.llm.training import sample_labelled_docs, sigmoid
from chartlake.llm.words import Words, mix64
from chartlake.operators.kernels import ship_kernels
from chartlake.scratch import materialize_as_table

WINDOW_RADIUS = 8
# Weight multipliers for a hit that is quoted, or that is reported speech without direct address.
_IF_QUOTED, _IF_REPORTED = 0.15, 0.5

# Lexicon priors: the expected number of abusive terms in a corpus, and the fraction of a term's
# occurrences that are in toxic texts, depending on whether it is often quoted.
_EXPECTED_TERMS, _TOXIC_USES = 100, (0.6, 0.9)
# Prior logistic regression weights, in order: intercept, total abuse, misspelled abuse, directly
# addressed abuse, non-abusive mentions and text length.
_PRIOR_WEIGHTS = np.array([-3.0, 4.5, 0.0, 1.0, 0.0, 0.0])

_HITS_TYPE = (
    "array<struct<position: bigint, word: string, term: string, edits: bigint, "
    "weight: double, abuse: double, is_addressed: boolean>>"
)
_BYTES_AT_ONCE = 1 << 21


class Lexicon:
    """Abusive terms with exact and misspelled weights, plus an allowlist of benign near matches."""

    def __init__(
        self,
        terms: list[str],
        weights: np.ndarray,
        misspelled_weights: np.ndarray,
        allowlist: set,
    ):
        self.terms = terms
        self.weights = weights
        self.misspelled_weights = misspelled_weights
        self.innocent = allowlist
        self._matcher = TermMatcher(terms)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the logistic regression feature matrix, with one row per text."""
        tokens = Tokens(texts)
        hits_per_text = self.hits(tokens)
        text_idx = hits_per_text.value_parent_indices().to_numpy()
        hits = hits_per_text.flatten()
        edits, weights, abuse, is_addressed = (
            hits.field(name).to_numpy(zero_copy_only=False)
            for name in ("edits", "weight", "abuse", "is_addressed")
        )
        factors = abuse, abuse * (edits == 0), abuse * is_addressed, 1 - abuse
        total_abuse, exact_abuse, addressed_abuse, mentions = (
            np.log1p(np.bincount(text_idx, weights * factor, len(texts)))
            for factor in factors
        )
        length = np.log1p(np.bincount(tokens.owners, minlength=len(texts)) / 500)
        intercept = np.ones(len(texts))
        return np.column_stack(
            [
                intercept,
                total_abuse,
                total_abuse - exact_abuse,
                addressed_abuse,
                mentions,
                length,
            ]
        )

    def hits(self, tokens: Tokens) -> pa.Array:
        """Return, for each text, the tokens that match a term exactly or as a misspelling."""
        term_ids, edits = self._matcher.match(tokens.words)
        weights = np.zeros(len(term_ids))
        matched_ids = np.flatnonzero(term_ids != NO_TERM)
        for word_id, word in zip(
            matched_ids, tokens.words.take(matched_ids).to_pylist()
        ):
            # A digit or symbol inside a word indicates deliberate obfuscation rather than a typo.
            is_intentional = not edits[word_id] or not word.isalpha()
            term_weights = self.weights if is_intentional else self.misspelled_weights
            weights[word_id] = (
                0 if word in self.innocent else term_weights[term_ids[word_id]]
            )

        hit_idx = np.flatnonzero(weights[tokens.numbers])
        word_ids = tokens.numbers[hit_idx]
        text_idx = tokens.owners[hit_idx]
        is_quoted, is_reported, is_addressed = tokens.context(hit_idx, WINDOW_RADIUS)
        is_reported_mention = is_reported & (is_quoted | ~is_addressed)
        fields = {
            "position": hit_idx - np.searchsorted(tokens.owners, text_idx),
            "word": tokens.words.take(word_ids),
            "term": pa.array(self.terms, pa.string()).take(term_ids[word_ids]),
            "edits": edits[word_ids],
            "weight": weights[word_ids],
            "abuse": np.where(is_quoted, _IF_QUOTED, 1)
            * np.where(is_reported_mention, _IF_REPORTED, 1),
            "is_addressed": is_addressed,
        }
        hits = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return build_list_array(
            hits, np.searchsorted(text_idx, np.arange(tokens.count + 1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for the features it extracts."""

    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        known_terms: Iterable[str] = (),
        max_examples: int = 30_000,
    ) -> "ToxicityModel":
        """Train on `labels.toxic` for at most `max_examples` documents, excluding the holdout set.

        `known_terms` are single words that are always included in the lexicon. With no terms and
        no examples, every text scores about 0.05.
        """
        examples = materialize_as_table(
            sample_labelled_docs(docs, labels, "toxic", max_examples)
        )
        lexicon = learn_lexicon(examples, known_terms)
        features_col = map_texts(
            col("text"),
            lambda texts: matrix_to_list_array(lexicon.evidence(texts)),
            "array<double>",
            _BYTES_AT_ONCE,
        )
        rows = examples.select(
            xxhash64("text", "label"), "label", features_col
        ).toArrow()
        _, targets, features = rows.take(np.argsort(rows[0].to_numpy())).columns
        features = (
            features.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(_PRIOR_WEIGHTS))
        )
        return cls(lexicon, _fit_logistic_regression(features, targets.to_numpy()))

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic, without truncating it.

        The score depends only on the text, so identical texts score the same. Null and empty texts
        have no hits and score like any short text without a lexicon term.
        """
        lexicon, weights = self.lexicon, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid((lexicon.evidence(texts) * weights).sum(axis=1)))

        return map_texts(text, score_batch, "double", _BYTES_AT_ONCE)

    def explain(self, text: Column) -> Column:
        """Return the terms matched in `text` with their word index, weight and `abuse` factor."""
        lexicon = self.lexicon
        return map_texts(
            text, lambda texts: lexicon.hits(Tokens(texts)), _HITS_TYPE, _BYTES_AT_ONCE
        )


def learn_lexicon(
    examples: DataFrame,
    known_terms: Iterable[str] = (),
    max_terms: int = 10_000,
    max_near_matches: int = 200_000,
) -> Lexicon:
    """Build a lexicon of the words in labelled `examples` that are more likely abusive than not.

    A word is counted once per text and once per pair of neighbours, so rare words in a heavily
    duplicated text are not mistaken for abusive terms. Misspellings are down-weighted when a term
    has many benign near matches. `max_terms` and `max_near_matches` cap the model size, keeping
    the words with the strongest support.
    """
    ship_kernels()
    occurrences = examples.mapInArrow(
        _extract_first_occurrences, "word string, neighbours int, label int"
    ).distinct()
    counts = occurrences.groupBy("word").agg(
        F.sum("label").alias("toxic"), count("*").alias("uses")
    )
    counts = materialize_as_table(counts)
    n_words, n_toxic, n_occurrences = counts.agg(
        count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_occurrences or 0) + 2)

    toxic = col("toxic")
    non_toxic = col("uses") - col("toxic")
    log_likelihood_ratios = [
        toxic * math.log(rate / base_rate)
        + non_toxic * math.log((1 - rate) / (1 - base_rate))
        for rate in np.maximum(_TOXIC_USES, base_rate)
    ]
    log_odds = greatest(*log_likelihood_ratios) + math.log(
        min(_EXPECTED_TERMS / (n_words + 1), 0.01)
    )
    weight = toxic / col("uses") / (1 + exp(-log_odds))
    candidate_terms = counts.filter((log_odds > 0) & (toxic > 1)).select("word", weight)
    learned_terms = (
        candidate_terms.orderBy(log_odds.desc(), "word").limit(max_terms).collect()
    )
    weights = dict(learned_terms) | {term.lower(): 1.0 for term in known_terms}
    terms = list(weights)
    weights = np.array(list(weights.values()))

    matcher = TermMatcher(terms)
    nearest_term_id = map_texts(
        col("word"), lambda words: pa.array(matcher.match(words)[0]), "bigint", 1 << 24
    )
    near_matches = counts.withColumn("term", nearest_term_id).filter(
        col("term") != NO_TERM
    )
    near_matches = (
        near_matches.orderBy(desc("uses"), "word").limit(max_near_matches).collect()
    )
    toxic_rate_sums = np.ones(len(terms))
    variant_counts = np.ones(len(terms))
    allowlist = set()
    for word, toxic_count, total_count, term_id in near_matches:
        if word != terms[term_id]:
            toxic_rate_sums[term_id] += toxic_count / total_count
            variant_counts[term_id] += 1
            if 2 * toxic_count < total_count:
                allowlist.add(word)
    misspelling_factors = (
        (toxic_rate_sums / variant_counts - base_rate) / (1 - base_rate)
    ).clip(0)
    return Lexicon(terms, weights, weights * misspelling_factors, allowlist)


def _extract_first_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence of each word in each text, with a hash of its two neighbours."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _BYTES_AT_ONCE):
            tokens = Tokens(batch["text"][row_slice])
            encoded = tokens.words.dictionary_encode()
            words = encoded.dictionary
            word_ids = encoded.indices.to_numpy()[tokens.numbers]
            hashed_words = Words(words)
            hashes = np.zeros(len(words), np.uint64)
            hashes[hashed_words.owners] = hashed_words.hashes
            in_same_text = tokens.owners[:-1] == tokens.owners[1:]
            neighbour_hashes = np.zeros(len(word_ids), np.uint64)
            neighbour_hashes[1:] += hashes[word_ids[:-1]] * in_same_text
            neighbour_hashes[:-1] += mix64(hashes)[word_ids[1:]] * in_same_text

            _, first_idx = np.unique(
                tokens.owners * len(words) + word_ids, return_index=True
            )
            occurrences = pa.record_batch(
                {
                    "word": words.take(word_ids[first_idx]),
                    "neighbours": neighbour_hashes[first_idx].astype(np.int32),
                    "label": batch["label"][row_slice].take(tokens.owners[first_idx]),
                }
            )
            yield occurrences.filter(pc.not_equal(occurrences["word"], ""))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Estimate MAP weights under a Gaussian prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        deviation = weights - _PRIOR_WEIGHTS
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + deviation @ deviation / 2

    weights = _PRIOR_WEIGHTS
    while True:
        probabilities = sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) + _PRIOR_WEIGHTS - weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            return weights
