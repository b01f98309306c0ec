"""Test substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.substrings import SubstringDedupSettings, remove_repeated_substrings
from rowtide.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import assert_same_rows, collect_dicts, collect_rows
from tests.llm.helpers import create_df, generate_words

SYMBOLS = st.text("abc", max_size=14)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(SYMBOLS, st.integers(1, 2)), max_size=4), SYMBOLS)
def test_matching_statistics_returns_longest_repeated_suffix_lengths(passages, query):
    def count_occurrences(substring):
        return sum(
            n
            for text, n in passages
            for i in range(len(text))
            if text.startswith(substring, i)
        )

    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or count_occurrences(query[end - size : end]) > 1
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(SuffixAutomaton.of(passages).matching_statistics(query)) == expected


def brute_force(docs, ngram_size):
    doc_words = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    counts = Counter(
        tuple(w[n : n + ngram_size])
        for _, w in doc_words
        for n in range(len(w) - ngram_size + 1)
    )
    for doc_id, words in doc_words:
        starts = (
            n for n in range(len(words)) if counts[tuple(words[n : n + ngram_size])] > 1
        )
        covered = {
            position
            for start in starts
            for position in range(start, start + ngram_size)
        }
        yield doc_id, b" ".join(
            w for n, w in enumerate(words) if n not in covered
        ), len(covered)


def outcome(deduplicated_df):
    rows = collect_rows(deduplicated_df.select("doc_id", "text", "n_removed"))
    return [
        (doc_id, b" ".join((text or "").encode().split()), n_removed)
        for doc_id, text, n_removed in rows
    ]


def make_corpus():
    """Build documents with overlapping passages, plus periodic texts and exact duplicates."""
    rng, texts = random.Random(3), []
    for n in range(90):
        shared_words = generate_words(rng.choice("aaabc"), 40)[
            rng.randrange(15) : rng.randrange(15, 41)
        ]
        texts.append(
            [
                *generate_words(n, rng.randrange(20)),
                *shared_words,
                *generate_words(-n, rng.randrange(20)),
            ]
        )
    texts += [rng.choices("xy", k=60) for _ in range(6)]
    texts += [
        ["la"] * 12,
        ["lu"] * 13,
        generate_words("twice", 12) * 2,
        *[generate_words("copy", 30)] * 40,
    ]
    return [(n, " ".join(text)) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupSettings(12),
        SubstringDedupSettings(
            12, anchor_occurrences=3, broadcast_words=60, lane_words=50
        ),
    ],
    ids=["broadcast", "tight"],
)
def test_removed_words_match_brute_force_regardless_of_limits(spark, repeats):
    docs = make_corpus()
    assert_same_rows(
        outcome(remove_repeated_substrings(create_df(spark, docs), repeats)),
        brute_force(docs, 12),
    )


def test_detects_rare_duplicate_overlapping_common_passage(spark):
    common_words = generate_words("common", 11)
    suffixes = [
        generate_words(f"tail {n if n > 19 else n // 2}", 2) for n in range(300)
    ]
    docs = [
        (n, " ".join([f"own{n}", *common_words, *suffix]))
        for n, suffix in enumerate(suffixes)
    ]
    expected = list(brute_force(docs, 13))
    assert sum(row[2] > 0 for row in expected) == 20
    assert_same_rows(
        outcome(
            remove_repeated_substrings(
                create_df(spark, docs), SubstringDedupSettings(13)
            )
        ),
        expected,
    )


def test_handles_edge_case_rows_and_long_text(spark):
    long_doc = generate_words("long", 120_000)
    texts = [
        None,
        "",
        " ",
        "too short",
        "too short",
        "A b c d",
        "a b c d",
        " ".join(long_doc),
    ]
    docs = [
        *enumerate(texts),
        (None, " ".join(long_doc[-4:])),
        (9, "p q r s"),
        (9, "p q r s"),
    ]
    docs.append((10, " ".join(long_doc[2000:9000])))
    assert_same_rows(
        outcome(
            remove_repeated_substrings(
                create_df(spark, docs), SubstringDedupSettings(4)
            )
        ),
        brute_force(docs, 4),
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [
        (" Title\n\nx y\tz  end\n", 1, "old"),
        ("start x\ny z ", 2, "old"),
        (None, 3, None),
    ]
    docs_df = create_df(spark, rows, "text string, doc int, n_removed string")
    actual = sorted(
        collect_dicts(remove_repeated_substrings(docs_df, SubstringDedupSettings(3))),
        key=lambda row: row["doc"],
    )
    removed_spans = [{"start": 1, "end": 4}]
    assert [tuple(row.values()) for row in actual] == [
        (" Title\n\nend\n", 1, 3, removed_spans),
        ("start", 2, 3, removed_spans),
        (None, 3, 0, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_substrings(create_df(spark, []))) == []
