"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurequery.kernels.arrays import expand_counts, lists
from featurequery.llm import words
from featurequery.llm.batches import map_text_batches, broadcast_model

ID_TYPE = np.dtype("<u4")

# Most words consist of Latin letters with optional trailing punctuation.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = re.compile(f"({_LETTER}+)([!-/:-@]{{0,4}})")
_PROBE_TEXT = " Two  words,\tthen\r\n\x0b\x0c1 2 MORE !! 's Größe?! déjà. dogs'"


class Encoder:
    """A ``tokenizers`` wrapper that caches the encoding of each distinct word if the tokenizer discards whitespace.

    The library spends most of its time on normalization and pre-tokenization, so plain words are passed directly to
    the model, using a precomputed translation of each letter. A probe text checks that both optimizations reproduce
    the tokenizer's ids; otherwise, the encoder falls back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        letters = re.findall(_LETTER, "".join(map(chr, range(256))))
        self._prepared_letters = str.maketrans(
            {letter: self._prepared(letter) for letter in letters}
        )
        self._memo, self._endings = words.WordCache(), {}
        self._by_word = (
            self._encode(_PROBE_TEXT)
            == self._encode_words(pa.array(_PROBE_TEXT.split())).flatten().to_pylist()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if self._by_word:
            text_words = words.split(texts)
            distinct, index = text_words.distinct()
            encoded = self._memo.look_up(distinct, self._encode_words).take(index)
            row = text_words.row
        else:
            encoded = _to_list_array(
                [self._encode(text or "") for text in texts.to_pylist()]
            )
            row = np.arange(len(texts))
        counts = np.bincount(row, encoded.value_lengths().to_numpy(), len(texts))
        return encoded.flatten().to_numpy(), counts.astype(np.int64)

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, word_array: pa.Array) -> pa.ListArray:
        model_tokenize = self._tokenizer.model.tokenize
        encoded = []
        for word in word_array.to_numpy(zero_copy_only=False):
            if match := _PLAIN_WORD.fullmatch(word):
                stem, suffix = match.groups()
                if suffix not in self._endings:
                    self._endings[suffix] = self._encode(suffix)
                ids = [
                    token.id
                    for token in model_tokenize(stem.translate(self._prepared_letters))
                ] + self._endings[suffix]
            encoded.append(ids if match else self._encode(word))
        return _to_list_array(encoded)

    def _prepared(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )


def tokenize(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_length: int = 4096
) -> DataFrame:
    """Return one row per document chunk: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens and ``eos_token_id`` is appended, so a null or empty text yields one
    token. Only documents longer than ``max_length`` are split, into full chunks and a remainder. ``start`` is the
    chunk's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers. Every row is
    processed, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    get_encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def encode_and_chunk(batch: pa.RecordBatch) -> dict:
        ids, counts = get_encoder().encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_token_id)
        doc_lengths = counts + 1
        row, chunk_idx = expand_counts(-(-doc_lengths // max_length))
        length = np.minimum(doc_lengths[row] - chunk_idx * max_length, max_length)
        offsets = (np.append(0, np.cumsum(length)) * ID_TYPE.itemsize).astype(np.int32)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * max_length,
            "length": length,
            "ids": pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            ),
        }

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return map_text_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), encode_and_chunk, schema
    )


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return lists(
        np.fromiter(chain.from_iterable(ids), ID_TYPE),
        np.fromiter(map(len, ids), np.int64),
    )
