"""Detect toxic passages as maximal-scoring segments of token log-odds, using extreme value theory.

A token is a word or word prefix strongly associated with the toxic label; all other words share one
out-of-vocabulary token with slightly negative log-odds. Nearby toxic words therefore accumulate
into a passage, whose score is not diluted by a long non-toxic text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from courtlab.llm.batches import (
    add_columns,
    broadcast_model,
    to_bytes_list,
    slice_batch,
    to_string_list,
)
from courtlab.llm.segments import ExtremeValues, Segment, find_maximal_segments
from courtlab.llm.words import WORD_PATTERN
from courtlab.workspace import materialize

_STEM_LENGTHS = range(4, 9)
_WORD_END = " "
# Scores are integer multiples of this unit, so their sums do not depend on row order.
_SCORE_UNIT = 1e-4
# A token must be over _LEAST_ODDS times as frequent in toxic texts, with a log-likelihood ratio of
# at least _LEAST_EVIDENCE. That is more than a difference in language or topic would explain.
_LEAST_ODDS, _LEAST_EVIDENCE = 2.0, 7.0
# Peaks-over-threshold cutoff: non-toxic segments scoring above it are used to estimate the tail.
_PEAK_FLOOR = 2.0

_PASSAGES_TYPE = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """The ``tokens`` and their ``scores``; the last score is for out-of-vocabulary words."""

    tokens: pa.Array
    scores: np.ndarray

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's word count and its maximal-scoring word segments."""
        forms, form_indices, offsets = _tokenise(texts)
        whole_words = pc.binary_join_element_wise(forms, _WORD_END, "")
        stems = (
            pc.utf8_slice_codeunits(forms, 0, length)
            for length in reversed(_STEM_LENGTHS)
        )
        longest_match = pc.coalesce(
            *(pc.index_in(term, self.tokens) for term in (whole_words, *stems))
        )
        scores = self.scores[longest_match.fill_null(-1).to_numpy()][form_indices]
        prefix_sums = np.cumsum(scores)
        positive_indices = np.flatnonzero(scores > 0)
        indices_by_text = np.split(
            positive_indices, np.searchsorted(positive_indices, offsets[1:-1])
        )
        for (start, stop), idx in zip(
            pairwise(offsets.tolist()), indices_by_text, strict=True
        ):
            fields = np.array(
                [
                    idx - start,
                    idx - start + 1,
                    prefix_sums[idx] - scores[idx],
                    prefix_sums[idx],
                ]
            )
            yield stop - start, find_maximal_segments(map(Segment, *fields.tolist()))


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, and the null distribution of segment scores in non-toxic texts."""

    lexicon: Lexicon
    chance: ExtremeValues


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 8000,
    max_tokens: int = 100_000,
    prior: float = 1.0,
) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) that have labels (``doc_id``, ``toxic``).

    At most ``max_per_class`` ids per class are sampled by hash, and the model keeps the
    ``max_tokens`` with the highest log-likelihood ratio. Token frequencies are smoothed with a
    Dirichlet prior, which adds a pseudocount of ``prior`` to every token, split in proportion to
    the class sizes. A quarter of the non-toxic texts is held out to calibrate the extreme value
    distribution.

    Labels with a null id or a value other than 0 and 1 are ignored, and an id with conflicting
    labels is treated as toxic. Without examples of both classes, the model flags nothing as toxic.
    """
    examples = docs.select("doc_id", "text").join(
        F.broadcast(_sample_per_class(labels, max_per_class)), "doc_id"
    )
    examples = materialize(examples.select("text", "toxic"))
    is_holdout = ~F.col("toxic") & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)
    lexicon = _fit_lexicon(examples.filter(~is_holdout), max_tokens, prior)
    return ToxicityModel(lexicon, _calibrate(examples.filter(is_holdout), lexicon))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.002
) -> DataFrame:
    """Add the toxic ``passages`` of each ``text``, a ``score`` from 0 to 1, and ``predicted``.

    A passage is a maximal-scoring segment whose p-value, relative to non-toxic texts of the same
    length, is at most ``significance``. Its ``start`` and ``end`` are in code points, end
    exclusive. The document's p-value p is that of its best segment or, if smaller, of all its
    passages combined. The score is significance / (significance + p), so it reaches 0.5, and
    ``predicted`` is 1, if and only if there is a passage.

    A null or empty text has p = 1. Each row is scored independently on its full text, regardless of
    length or duplicates. Empty input gives empty output. Other columns are preserved, unless they
    share a name with an added column.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> tuple:
        null_dist = model_broadcast.value.chance
        all_passages = []
        scores = []
        for row, (n_words, segments) in enumerate(
            model_broadcast.value.lexicon.segments(texts)
        ):
            p_values = [
                null_dist.p_value([_log_odds(segment)], n_words) for segment in segments
            ]
            scored = zip(segments, p_values, strict=True)
            significant = [
                (segment, p_value)
                for segment, p_value in scored
                if p_value <= significance
            ]
            passages = []
            if significant:
                p_values.append(
                    null_dist.p_value(
                        [_log_odds(segment) for segment, _ in significant], n_words
                    )
                )
                (text,) = to_string_list(texts.slice(row, 1))
                spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
                passages = [
                    (
                        spans[segment.start][0],
                        spans[segment.stop - 1][1],
                        _log_odds(segment),
                        p_value,
                    )
                    for segment, p_value in significant
                ]
            all_passages.append(passages)
            scores.append(significance / (significance + min(p_values, default=1.0)))
        return all_passages, scores, [int(value >= 0.5) for value in scores]

    return add_columns(
        docs,
        ["text"],
        f"passages {_PASSAGES_TYPE}, score double, predicted int",
        score_batch,
    )


def _log_odds(segment: Segment) -> float:
    return (segment.after - segment.before) * _SCORE_UNIT


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalised word forms, each word's index into them, and the offsets of the texts.

    Words are normalised by lowercasing and keeping only letters, combining marks and digits.
    """
    split = pc.ascii_split_whitespace(pa.array(to_string_list(texts), pa.string()))
    is_word = pc.binary_length(split.values).to_numpy() > 0
    words = split.values.filter(is_word).dictionary_encode()
    offsets = np.append(0, np.cumsum(is_word))[split.offsets.to_numpy()]
    forms = pc.utf8_lower(words.dictionary)
    needs_cleaning = pc.invert(pc.utf8_is_alnum(forms))
    cleaned = pc.replace_substring_regex(
        forms.filter(needs_cleaning), r"[^\pL\pM\pN]+", ""
    )
    return (
        pc.replace_with_mask(forms, needs_cleaning, cleaned),
        words.indices.to_numpy(),
        offsets,
    )


def _sample_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    valid = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    doc_labels = valid.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    non_toxic, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (False, True)
    )
    return non_toxic.union(toxic)


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word with its text's label and a hash of its two neighbouring words."""
    for chunk in (chunk for batch in batches for chunk in slice_batch(batch, "text")):
        forms, form_indices, offsets = _tokenise(chunk["text"])
        hashes = np.fromiter(map(xxh32_intdigest, to_bytes_list(forms)), np.uint32)[
            form_indices
        ]
        prev_hashes = np.insert(hashes, 0, 0)
        next_hashes = np.append(hashes, np.uint32(0))
        prev_hashes[offsets], next_hashes[offsets] = 0, 0
        context = (prev_hashes[:-1] * 31 + next_hashes[1:]).view(np.int32)
        toxic = np.repeat(
            chunk["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        yield pa.record_batch(
            {"word": forms.take(form_indices), "context": context, "toxic": toxic}
        )


def _fit_lexicon(examples: DataFrame, max_tokens: int, prior: float) -> Lexicon:
    # Count each word once per pair of neighbours. Otherwise duplicates of one toxic text would make
    # all its rare words look toxic.
    contexts = examples.mapInArrow(
        _extract_word_contexts, "word string, context int, toxic boolean"
    ).distinct()
    word_counts = materialize(
        contexts.groupBy("word").agg(
            F.count_if("toxic").alias("toxic"), F.count("*").alias("n")
        )
    )
    sums = [F.sum("toxic").alias("toxic"), F.sum("n").alias("n")]
    total_toxic, total_count = word_counts.agg(*sums).first()
    if not total_toxic or total_toxic == total_count:
        return Lexicon(pa.array([], pa.string()), np.array([-1]))

    base_rate = total_toxic / total_count
    min_rate = _LEAST_ODDS * base_rate / (_LEAST_ODDS * base_rate + 1 - base_rate)
    toxic = F.col("toxic")
    non_toxic = F.col("n") - F.col("toxic")
    n = F.col("n")
    log_likelihood_ratio = toxic * F.log(toxic / n / min_rate) + F.zeroifnull(
        non_toxic * F.log(non_toxic / n / (1 - min_rate))
    )
    stems = [
        F.when(F.length("word") >= length, F.left("word", F.lit(length)))
        for length in _STEM_LENGTHS
    ]
    terms = F.array_compact(F.array(F.concat("word", F.lit(_WORD_END)), *stems))
    top_tokens = (
        word_counts.select(F.explode(terms).alias("token"), "toxic", "n")
        .groupBy("token")
        .agg(*sums)
        .filter((toxic > min_rate * n) & (log_likelihood_ratio >= _LEAST_EVIDENCE))
        .orderBy(log_likelihood_ratio.desc(), "token")
        .limit(max_tokens)
    )
    counts = {token: np.array(pair) for token, *pair in top_tokens.collect()}
    counts[""] = np.array([total_toxic, total_count])

    # A word matches only its longest token, so subtract each token's counts from the next shorter one.
    exclusive_counts = dict(counts)
    for token in filter(None, counts):
        prefix = next(
            token[:end] for end in reversed(range(len(token))) if token[:end] in counts
        )
        exclusive_counts[prefix] = exclusive_counts[prefix] - counts[token]
    toxic_counts, token_counts = np.array(list(exclusive_counts.values())).T
    smoothed = [
        toxic_counts + prior * base_rate,
        token_counts - toxic_counts + prior * (1 - base_rate),
    ]
    log_odds = np.log(smoothed[0] / smoothed[0].sum()) - np.log(
        smoothed[1] / smoothed[1].sum()
    )
    scores = np.floor(log_odds / _SCORE_UNIT).astype(np.int64)
    return Lexicon(pa.array(list(exclusive_counts)[:-1], pa.string()), scores)


def _calibrate(non_toxic: DataFrame, lexicon: Lexicon) -> ExtremeValues:
    def compute_peak_stats(texts: pa.Array) -> list:
        rows = []
        for n_words, segments in lexicon.segments(texts):
            excesses = [
                peak - _PEAK_FLOOR
                for peak in map(_log_odds, segments)
                if peak > _PEAK_FLOOR
            ]
            rows.append(
                (n_words, len(excesses), math.ceil(sum(excesses) / _SCORE_UNIT))
            )
        return list(zip(*rows, strict=True))

    peak_stats = add_columns(
        non_toxic,
        ["text"],
        "n_words long, n_peaks long, excess long",
        compute_peak_stats,
    )
    sums = (F.zeroifnull(F.sum(name)) for name in ("n_words", "n_peaks", "excess"))
    n_words, n_peaks, excess = peak_stats.agg(*sums).first()
    return ExtremeValues.fit(n_words, n_peaks, excess * _SCORE_UNIT, _PEAK_FLOOR)
