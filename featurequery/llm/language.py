"""Language identification using unigram models that marginalize over all segmentations of a text.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. The likelihood of a
word is the product of its piece probabilities, summed over all segmentations. The forward algorithm computes that
sum, and expectation-maximization (EM) estimates the probabilities (Kudo, "Subword Regularization", 2018).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.kernels.arrays import run_start_mask, expand_counts, slice_by_weight
from featurequery.llm import words
from featurequery.llm.batches import (
    map_text_batches,
    broadcast_model,
    with_kernel_columns,
)
from featurequery.plans.staging import stage_columns

UNDETERMINED = "und"

# Long unbroken runs of letters are scored in segments of this many bytes, which bounds the steps per pass.
_MAX_SEGMENT_BYTES = 1024
# Size limit for one lattice, measured as word bytes times the number of languages scored.
_MAX_CELLS_PER_BATCH = 1 << 18
# Weight of the background distribution shared by all languages, so that a piece unseen in all of them favors none.
_SMOOTHING = 0.01


class Vocabulary:
    """A subword vocabulary in which a leading space marks the start of a word.

    All single bytes are added as a fallback, so any text can be segmented.
    """

    def __init__(self, pieces: Sequence[str]):
        self.pieces = sorted(
            {piece.encode() for piece in pieces if piece}
            | {bytes([code]) for code in range(256)}
        )
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        transitions = sorted(
            (node_ids[prefix[:-1]] * 256 + prefix[-1], node_ids[prefix])
            for prefix in prefixes[1:]
        )
        self._moves, self._targets = np.array(transitions).T.copy()
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model that can occur in lowercase words."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(piece_id).replace("▁", " ")
            for piece_id in range(len(model))
        ]
        is_usable = pc.match_substring_regex(pieces, r"^ ?[\p{Ll}\p{Lm}\p{Lo}\p{M}]*$")
        return cls(pc.filter(pieces, is_usable).to_pylist())

    def __len__(self) -> int:
        return len(self.pieces)

    def find(self, data: np.ndarray, max_lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and ID of every piece in ``data`` that is no longer than ``max_lengths[start]``."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        length = 0
        matches = [(start[:0],) * 3]
        while len(start):
            transition = node * 256 + data[start + length]
            index = np.minimum(
                np.searchsorted(self._moves, transition), len(self._moves) - 1
            )
            in_trie = self._moves[index] == transition
            start = start[in_trie]
            node = self._targets[index[in_trie]]
            length = length + 1
            piece_id = self._piece_at[node]
            matches.append(
                (
                    start[piece_id >= 0],
                    np.full((piece_id >= 0).sum(), length),
                    piece_id[piece_id >= 0],
                )
            )
            can_extend = max_lengths[start] > length
            start, node = start[can_extend], node[can_extend]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, word_array: pa.Array, vocabulary: Vocabulary):
        data, offsets = words.as_bytes(pc.binary_join_element_wise("", word_array, " "))
        word_index, position = expand_counts(np.diff(offsets))
        depth = position % _MAX_SEGMENT_BYTES
        segment_index = np.cumsum(depth == 0) - 1
        segment_starts = np.flatnonzero(depth == 0)
        segment_sizes = np.diff(segment_starts, append=len(data))
        start, length, self.piece = vocabulary.find(
            data, segment_sizes[segment_index] - depth
        )
        self.word = word_index[start]
        self._stretch = segment_index[start]
        self._source = start + self._stretch
        self._source_depth = depth[start]
        self._target, self._target_depth = (
            self._source + length,
            self._source_depth + length,
        )
        self._first = segment_starts + np.arange(len(segment_starts))
        self._last = self._first + segment_sizes
        self._first_stretch = np.flatnonzero(position[segment_starts] == 0)
        self._nodes = len(data) + len(segment_starts)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Compute log-likelihoods of shape (words, models) from log probabilities of shape (pieces, models)."""
        return np.add.reduceat(
            self._forward(log_probabilities[self.piece])[self._last],
            self._first_stretch,
        )

    def edge_shares(self, edge_log_probs: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each edge within its word, using the forward-backward algorithm."""
        weights = edge_log_probs[:, None]
        forward = self._forward(weights)[:, 0]
        backward = self._sweep(
            weights, self._last, self._target, self._source, -self._source_depth
        )[:, 0]
        log_normalizer = forward[self._last][self._stretch]
        return np.exp(
            forward[self._source]
            + edge_log_probs
            + backward[self._target]
            - log_normalizer
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._first, self._source, self._target, self._target_depth
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        step: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path weights from ``start_nodes`` to each node, vectorized across words."""
        log_sums = np.full((self._nodes, weights.shape[1]), -np.inf)
        log_sums[start_nodes] = 0
        order = np.argsort(step * self._nodes + target)
        for edges in np.split(order, np.flatnonzero(run_start_mask(step[order]))[1:]):
            starts = np.flatnonzero(run_start_mask(target[edges]))
            log_sums[target[edges[starts]]] = np.logaddexp.reduceat(
                log_sums[source[edges]] + weights[edges], starts
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models, stored as log probabilities of shape (pieces, languages)."""

    languages: list[str]
    vocabulary: Vocabulary
    log_probabilities: np.ndarray

    def score_words(self, word_array: pa.Array) -> np.ndarray:
        """Return the log-likelihood of each word in each language, with shape (words, languages)."""
        lattices = _iter_lattices(word_array, self.vocabulary, len(self.languages))
        return np.concatenate(
            [lattice.log_likelihoods(self.log_probabilities) for _, lattice in lattices]
        )


def fit(
    train_df: DataFrame,
    vocabulary: Vocabulary,
    iterations: int = 3,
    most_languages: int = 500,
) -> LanguageModel:
    """Fit piece probabilities on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Word counts per language are computed once. Each EM iteration then aggregates expected piece counts over the
    distinct words. Only these aggregates are collected to the driver, at most one per piece and language.
    Raises ``ValueError`` for more than ``most_languages`` distinct labels. Without labels, the model has no languages.
    """
    train_df = train_df.select("text", F.col("lang").cast("string")).dropna()
    languages = sorted(
        row.lang
        for row in train_df.select("lang")
        .distinct()
        .limit(most_languages + 1)
        .collect()
    )
    if len(languages) > most_languages:
        raise ValueError(f"The labels name more than {most_languages} languages.")
    model = LanguageModel(
        languages,
        vocabulary,
        np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary))),
    )
    if not languages:
        return model
    word_counts = stage_columns(_count_words(train_df, languages))
    for _ in range(iterations):
        model = LanguageModel(
            languages,
            vocabulary,
            _compute_smoothed_log_probs(_compute_expected_counts(word_counts, model)),
        )
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` under a uniform prior, and an ``accepted`` flag.

    Only the lowercased letters of ``text`` are scored. Ties resolve to the language that sorts first. Texts that are
    null or have no letters get ``und`` with score 0 and are rejected. Texts below ``min_score`` are also rejected.
    A model with no languages predicts ``und`` for every text, but accepts any text that contains letters.
    """
    get_broadcast = broadcast_model(docs.sparkSession, (model, words.WordCache()))

    def predict(texts: pa.Array) -> dict:
        local_model, cache = get_broadcast()
        has_letters = pc.match_substring_regex(texts.fill_null(""), r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        best_index = np.zeros(len(texts), np.int64)
        score = np.zeros(len(texts))
        if local_model.languages:
            log_likelihoods = _score_texts(texts, local_model, cache)
            best_index = np.where(has_letters, log_likelihoods.argmax(axis=1) + 1, 0)
            score = has_letters / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        accepted = has_letters & ((score >= min_score) | (not local_model.languages))
        predictions = pa.array([UNDETERMINED, *local_model.languages]).take(best_index)
        return {"lang_pred": predictions, "score": score.round(6), "accepted": accepted}

    return with_kernel_columns(
        docs,
        predict,
        {"lang_pred": "STRING", "score": "DOUBLE", "accepted": "BOOLEAN"},
        "text",
    )


def _score_texts(
    texts: pa.Array, model: LanguageModel, cache: words.WordCache
) -> np.ndarray:
    """Return the log-likelihood of each text in each language.

    Pieces never cross word boundaries, so the likelihood of a text is the product of its word likelihoods.
    """
    num_languages = len(model.languages)

    def score_uncached(new_words: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            model.score_words(new_words).astype(np.float32).ravel(), num_languages
        )

    tokenized = words.plain(texts, digits=False)
    (distinct_words, word_index), row_index = tokenized.distinct(), tokenized.row
    scores = (
        cache.look_up(distinct_words, score_uncached)
        .flatten()
        .to_numpy()
        .reshape(-1, num_languages)
    )
    return np.stack(
        [np.bincount(row_index, column[word_index], len(texts)) for column in scores.T],
        axis=1,
    )


def _count_words(train_df: DataFrame, languages: list[str]) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokenized = words.plain(batch["text"], digits=False)
        distinct_words, word_index = tokenized.distinct()
        language_index = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()[
            tokenized.row
        ]
        pairs, counts = np.unique(
            word_index.astype(np.int64) * len(languages) + language_index,
            return_counts=True,
        )
        return {
            "language": pairs % len(languages),
            "text": distinct_words.take(pairs // len(languages)),
            "n": counts,
        }

    partial_counts = map_text_batches(
        train_df, count_batch, "language BIGINT, text STRING, n BIGINT"
    )
    return partial_counts.groupBy("language", "text").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts: DataFrame, model: LanguageModel
) -> np.ndarray:
    get_broadcast = broadcast_model(word_counts.sparkSession, model)

    def run_e_step(batch: pa.RecordBatch) -> dict:
        local_model = get_broadcast()
        log_probs = local_model.log_probabilities.ravel()
        expected_counts = np.zeros(len(log_probs))
        for chunk, lattice in _iter_lattices(batch["text"], local_model.vocabulary, 1):
            language_index, word_count = (
                batch[name][chunk].to_numpy()[lattice.word]
                for name in ("language", "n")
            )
            flat_index = lattice.piece * len(local_model.languages) + language_index
            np.add.at(
                expected_counts,
                flat_index,
                word_count * lattice.edge_shares(log_probs[flat_index]),
            )
        return {
            "cell": np.flatnonzero(expected_counts),
            "uses": expected_counts[expected_counts != 0],
        }

    partial_counts = map_text_batches(
        word_counts, run_e_step, "cell BIGINT, uses DOUBLE"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    expected_counts = np.zeros(model.log_probabilities.shape)
    expected_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    return expected_counts


def _compute_smoothed_log_probs(expected_counts: np.ndarray) -> np.ndarray:
    language_probs = expected_counts / np.maximum(expected_counts.sum(axis=0), 1)
    background_probs = (
        language_probs.mean(axis=1, keepdims=True) + 1 / len(expected_counts)
    ) / 2
    return np.log((1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs)


def _iter_lattices(
    word_array: pa.Array, vocabulary: Vocabulary, num_models: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_weight(
        pc.binary_length(word_array).to_numpy(),
        max(_MAX_CELLS_PER_BATCH // num_models, _MAX_SEGMENT_BYTES),
    ):
        yield chunk, Lattice(word_array[chunk], vocabulary)
