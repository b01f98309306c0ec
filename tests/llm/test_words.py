"""Test the vectorised word helpers against plain Python equivalents."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.words import Words, ngram_hashes

PARTS = st.sampled_from(
    [b"a", b"b", b"\0", b"\xff", b"abcdefgh", b" ", b"\x0b", b"\n", b"\x1c"]
)
TEXTS = st.lists(st.lists(PARTS, max_size=30).map(b"".join), max_size=4)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_match(texts, size):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.data[start:end] for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.owners().tolist() == [
        n for n, text in enumerate(texts) for _ in text.split()
    ]
    hashes = ngram_hashes(words.hashes(), size).tolist()
    ngrams = [tuple(expected[n : n + size]) for n in range(len(expected) - size + 1)]
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 8))
def test_stem_hashes_match_iff_word_prefixes_match(texts, size):
    prefixes = [word[:size] for text in texts for word in text.split()]
    word_indices, hashes = (array.tolist() for array in Words(texts).stems(size))
    assert word_indices == [n for n, stem in enumerate(prefixes) if len(stem) == size]
    stems = [prefixes[n] for n in word_indices]
    assert len(set(hashes)) == len(set(stems)) == len(set(zip(hashes, stems)))
