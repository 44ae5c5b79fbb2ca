"""A toxicity classifier using averaged subword embeddings and a linear softmax layer (Joulin et al., 2017).

Each word and its character n-grams are hashed into an embedding table. An unseen misspelling still shares most of
its n-grams, and therefore most of its vectors, with the original word.

Averaging over a long text would dilute the signal from a single abusive paragraph. Each passage is therefore scored
separately, and the text gets the maximum passage score, during both training and inference.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurequery.kernels.arrays import (
    run_start_mask,
    expand_counts,
    repeat_indices,
    slice_by_weight,
)
from featurequery.llm import words
from featurequery.llm.batches import broadcast_model, with_kernel_columns
from featurequery.plans.columns import union_all
from featurequery.plans.staging import stage_columns

_GRAM_LENGTHS = range(3, 8)
_WORD_BYTES_PER_BATCH = 1 << 18
# Minimum frequency in the training sample for a subword to get an embedding.
_MIN_OCCURRENCES = 3
# Adam's decay rates (beta1, beta2) and the learning rate for the small softmax layer.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_OUTPUT_RATE = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, sampling limits and training hyperparameters.

    At most ``sample_rows`` labelled documents are sampled per class, stopping once ``sample_bytes`` is reached;
    texts are never truncated. ``sparsity`` shrinks each embedding towards zero in proportion to the square root of
    its subword's frequency, so only subwords whose usage differs between classes by more than chance stay nonzero.
    Texts longer than ``passage_words`` words are split into the fewest evenly sized passages within that limit.
    """

    passage_words: int = 256
    buckets: int = 1 << 20
    dimensions: int = 8
    epochs: int = 60
    learning_rate: float = 0.3
    sparsity: float = 0.001
    sample_rows: int = 10_000
    sample_bytes: int = 6 << 20
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """``softmax(mean(word vectors) @ output + bias)``, where a word's vector is the sum of its subwords' embeddings.

    ``embeddings`` has one row per bucket in ``used``; all other buckets have zero embeddings.
    """

    passage_words: int
    buckets: int
    used: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def word_margins(self, word_array: pa.Array) -> pa.Array:
        """Return each word's log-odds contribution. The model is linear before the softmax, so scalars suffice."""
        margins = np.zeros(len(word_array))
        for word, bucket in hash_subwords(word_array, self.buckets):
            np.add.at(margins, word, self._bucket_margins[bucket])
        return pa.array(margins)

    @cached_property
    def _bucket_margins(self) -> np.ndarray:
        margins = np.zeros(self.buckets)
        margins[self.used] = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        return margins


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded random sample of the ``docs`` labelled 0 or 1 in ``labels``, which has ``(doc_id, toxic)``.

    Other label values, including nulls, and labels with no matching document are ignored. Duplicate documents count
    once and are toxic if any of their labels is 1. With no labels, every text scores just below 0.5.
    """
    sample = _sample_training_docs(docs, labels, config).toArrow().sort_by("doc_id")
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, 1 if ``score >= 0.5`` and else 0.

    Every passage is scored, regardless of text length, and the maximum is used. Case and punctuation are ignored.
    A text that is null or has no words is scored from the bias alone. No shuffle is required.
    """
    get_model_and_cache = broadcast_model(docs.sparkSession, (model, words.WordCache()))

    def predict(texts: pa.Array) -> dict:
        local_model, cache = get_model_and_cache()
        passages, text_starts = _split_passages(texts, local_model.passage_words)
        distinct, index = passages.distinct()
        margins = cache.look_up(distinct, local_model.word_margins).to_numpy()[index]
        mean = np.bincount(passages.row, margins, len(passages.counts)) / np.maximum(
            passages.counts, 1
        )
        probability = _sigmoid(
            np.maximum.reduceat(mean, text_starts)
            + local_model.bias[1]
            - local_model.bias[0]
        )
        return {
            "score": probability,
            "predicted": (probability >= 0.5).astype(np.int32),
        }

    return with_kernel_columns(
        docs, predict, {"score": "DOUBLE", "predicted": "INT"}, "text"
    )


def hash_subwords(
    word_array: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(word indices, hash buckets)`` for each word and the n-grams of ``<word>``, in word order."""
    for batch in slice_by_weight(
        pc.binary_length(word_array).to_numpy(), _WORD_BYTES_PER_BATCH
    ):
        padded = pc.binary_join_element_wise("<", word_array[batch], ">", "")
        code_points = np.frombuffer(
            words.as_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(padded).to_numpy()
        word, position = expand_counts(lengths)
        hashes = np.append(
            words.mix_hash(code_points), np.zeros(max(_GRAM_LENGTHS), np.uint64)
        )
        grams = [
            words.fingerprints(padded)[word],
            *(words.rolling_hash(hashes, n)[: len(word)] for n in _GRAM_LENGTHS),
        ]
        is_valid = np.stack(
            [position == 0, *(position + n <= lengths[word] for n in _GRAM_LENGTHS)],
            axis=1,
        )
        bucket = words.mix_hash(np.stack(grams, axis=1)[is_valid]) % n_buckets
        yield np.repeat(
            (batch.start + word).astype(np.int32), is_valid.sum(axis=1)
        ), bucket.astype(np.int32)


def train(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    """Jointly fit the embeddings and softmax layer using full-batch Adam, with a group-lasso step after each epoch."""
    passages, text_starts = _split_passages(texts, config.passage_words)
    text_idx = repeat_indices(np.diff(text_starts, append=len(passages.counts)))
    term_freqs, word_subwords, used_buckets = _build_bag_matrices(
        passages, config.buckets
    )
    # Weight by inverse square root of class frequency so that 0.5 remains a reasonable decision threshold.
    class_weights = np.sqrt(np.bincount(labels, minlength=2))
    sample_weight = 1 / (class_weights[labels] * class_weights.sum())

    def propagate_to_subwords(per_text: np.ndarray, odds: np.ndarray) -> np.ndarray:
        # Labels are per text, so distribute each text's value across its passages in proportion to their odds.
        per_passage = (per_text / np.add.reduceat(odds, text_starts))[text_idx] * odds
        return word_subwords.transposed_times(
            term_freqs.transposed_times(per_passage)
        ).astype(np.float32)

    penalty = (
        config.sparsity
        * np.sqrt(propagate_to_subwords(sample_weight, np.ones(len(text_idx))) + 1e-4)[
            :, None
        ]
    )
    embeddings = np.zeros((len(used_buckets), config.dimensions), np.float32)
    output = np.random.default_rng(config.seed).standard_normal(
        (config.dimensions, 2), np.float32
    )
    bias = np.log(class_weights + [0.11, 0.1])
    moments = [_AdamMoments(parameters) for parameters in (embeddings, output, bias)]
    for _ in range(config.epochs):
        # With two classes, the softmax and all its gradients depend only on the difference of the logits.
        direction = output[:, 1] - output[:, 0]
        margin = (
            term_freqs.times(word_subwords.times(embeddings @ direction))
            + bias[1]
            - bias[0]
        )
        max_margin = np.maximum.reduceat(margin, text_starts)
        error = sample_weight * (_sigmoid(max_margin) - labels)
        subword_grad = propagate_to_subwords(
            error, np.exp(margin - max_margin[text_idx])
        )
        for parameters, gradient, state in zip(
            (output, bias), (subword_grad @ embeddings, error.sum()), moments[1:]
        ):
            mean, rms = state.update(np.multiply.outer(gradient, [-1, 1]))
            parameters -= _OUTPUT_RATE * mean / (rms + 1e-8)
        mean, rms = moments[0].update(np.outer(subword_grad, direction))
        shrinkage = penalty * np.linalg.norm(direction)
        step_size = config.learning_rate / (rms + shrinkage + 1e-12)
        embeddings -= step_size * mean
        embeddings *= np.maximum(
            1 - step_size * shrinkage / (_row_norms(embeddings) + 1e-20), 0
        )
    nonzero = embeddings.any(axis=1)
    return ToxicityModel(
        config.passage_words,
        config.buckets,
        used_buckets[nonzero],
        embeddings[nonzero],
        output,
        bias,
    )


class _SparseMatrix:
    """A sparse matrix built from coordinate (COO) entries sorted by row."""

    def __init__(
        self,
        row: np.ndarray,
        column: np.ndarray,
        value: np.ndarray | float,
        shape: tuple[int, int],
    ):
        self._firsts = np.flatnonzero(run_start_mask(row))
        self._rows, self._counts = row[self._firsts], np.diff(
            self._firsts, append=len(row)
        )
        self._column = column.astype(np.intp)
        self._value = np.float32(value)
        self._shape = shape

    def times(self, vector: np.ndarray) -> np.ndarray:
        result = np.zeros(self._shape[0], np.float32)
        result[self._rows] = np.add.reduceat(
            vector[self._column] * self._value, self._firsts
        )
        return result

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        products = np.repeat(vector[self._rows].astype(float), self._counts)
        return np.bincount(
            self._column,
            np.multiply(products, self._value, out=products),
            self._shape[1],
        )


class _AdamMoments:
    """Adam moment estimates: moving averages of the gradient and of its squared row norms."""

    def __init__(self, parameters: np.ndarray):
        self._mean = np.zeros_like(parameters)
        self._square = 0.0
        self._steps = 0

    def update(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (_row_norms(gradient) ** 2 - self._square)
        return self._mean / (1 - _MEAN_DECAY**self._steps), np.sqrt(
            self._square / (1 - _SQUARE_DECAY**self._steps)
        )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    valid_labels = (
        labels.where("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) AS toxic"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    random_order = (F.xxhash64("doc_id", F.lit(config.seed)), "doc_id")
    class_dfs = (matched_labels.where(F.col("toxic") == label) for label in (0, 1))
    sampled = union_all(
        df.orderBy(*random_order).limit(config.sample_rows) for df in class_dfs
    )
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = stage_columns(
        joined.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    # Collect the sizes first so the byte limit is applied before any text reaches the driver.
    sizes = texts.select(
        "doc_id",
        "toxic",
        F.octet_length("text").alias("size"),
        random_order[0].alias("lot"),
    )
    sizes_pdf = sizes.toArrow().to_pandas().sort_values(["lot", "doc_id"])
    bytes_before = (
        sizes_pdf.astype({"size": "int64"}).groupby("toxic")["size"].cumsum()
        - sizes_pdf["size"]
    )
    cutoffs = (
        sizes_pdf[bytes_before < config.sample_bytes].groupby("toxic")["lot"].max()
    )
    return texts.where(
        random_order[0]
        <= F.lit([int(cutoffs.get(label, 0)) for label in (0, 1)])[F.col("toxic")]
    )


def _split_passages(texts: pa.Array, max_words: int) -> tuple[words.Words, np.ndarray]:
    """Return the words by passage and each text's first passage index. A text with no words gets one empty passage."""
    tokens = words.plain(texts)
    n_passages = np.maximum(-(-tokens.counts // max_words), 1)
    row, index = expand_counts(n_passages)
    return (
        tokens._replace(counts=(tokens.counts[row] + index) // n_passages[row]),
        np.cumsum(n_passages) - n_passages,
    )


def _build_bag_matrices(
    passages: words.Words, n_buckets: int
) -> tuple[_SparseMatrix, _SparseMatrix, np.ndarray]:
    """Return the passage-word frequency matrix, the word-subword matrix, and the bucket of each subword column."""
    distinct, index = passages.distinct()
    pairs, counts = np.unique(passages.row * len(distinct) + index, return_counts=True)
    row, word = np.divmod(pairs, max(len(distinct), 1))
    term_freqs = _SparseMatrix(
        row, word, counts / passages.counts[row], (len(passages.counts), len(distinct))
    )

    passages_per_word = np.bincount(word, minlength=len(distinct)).astype(float)
    word, bucket = map(np.concatenate, zip(*hash_subwords(distinct, n_buckets)))
    frequent = (
        np.bincount(bucket, passages_per_word[word], n_buckets) >= _MIN_OCCURRENCES
    )
    word = word[frequent[bucket]]
    column = (np.cumsum(frequent, dtype=np.int32) - 1)[bucket[frequent[bucket]]]
    return (
        term_freqs,
        _SparseMatrix(word, column, 1.0, (len(distinct), frequent.sum())),
        np.flatnonzero(frequent),
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the softmax probability for two logits that differ by ``margin``."""
    return np.exp(-np.logaddexp(0, -margin))


def _row_norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", rows, rows))[..., None]
