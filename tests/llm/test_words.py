import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from featurequery.llm import words
from tests.llm.texts import split

TEXTS = st.lists(
    st.none() | st.text("ab é\t\n\r\x0b\x0c\x00\xa0\x1f", max_size=40), max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_split_tokenizes_on_ascii_whitespace(texts):
    actual = words.split(pa.array([None, *texts], pa.string())[1:])
    assert actual.values.to_pylist() == [word for text in texts for word in split(text)]
    assert actual.counts.tolist() == [len(split(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_fingerprints_match_iff_words_match(texts, width):
    grams = words.split(pa.array(texts, pa.string())).grams(width, pad=True)
    word_tuples = [
        tuple(split(texts[row])[start : start + width])
        for row, start in zip(grams.row, grams.position)
    ]
    assert len(word_tuples) == sum(
        max(len(split(text)) - width + 1, bool(split(text))) for text in texts
    )
    assert (
        len(set(word_tuples))
        == len(set(grams.fingerprint))
        == len(set(zip(word_tuples, grams.fingerprint)))
    )


def test_long_word_fingerprints_depend_on_every_byte_and_chunk_order():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    variants += ["x" * 8 + a * 8 + b * 8 for a, b in ("ab", "ba")]
    assert len(set(words.fingerprints(pa.array(variants)))) == len(variants)


def test_plain_lowercases_and_strips_punctuation():
    texts = pa.array(["«Élan»—It's 2 GO…", None, "?!"])
    assert words.plain(texts).values.to_pylist() == ["élan", "it", "s", "2", "go"]
    assert words.plain(texts, digits=False).counts.tolist() == [4, 0, 0]


def test_cache_computes_each_word_once_and_stays_correct_when_full():
    cache_misses = []

    def compute_lengths(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pc.utf8_length(uncached_words)

    cache = words.WordCache()
    assert cache.look_up(pa.array(["a", "bb"]), compute_lengths).to_pylist() == [1, 2]
    assert cache.look_up(pa.array(["ccc", "a"]), compute_lengths).to_pylist() == [3, 1]
    assert cache_misses == ["a", "bb", "ccc"]
    small_cache = words.WordCache(most_bytes=100)
    for seed in range(20):
        sizes = np.random.default_rng(seed).permutation(30)[:10].tolist()
        assert (
            small_cache.look_up(
                pa.array(["x" * size for size in sizes]), compute_lengths
            ).to_pylist()
            == sizes
        )
