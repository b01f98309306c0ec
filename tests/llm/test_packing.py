"""Test that sequence packing preserves each document's token IDs and fills sequences and steps."""

import os
import random
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rowtide.llm.packing import Packing, pack_documents
from rowtide.llm.tokens import token_ids
from tests.brute_force.feeds import group_by
from tests.helpers import assert_same_rows, collect_dicts, collect_rows
from tests.llm.helpers import create_df, generate_prose

TOKENISED_SCHEMA = "doc_id long, ids binary"


def make_tokenised_docs(lengths):
    return [
        (n, np.arange(n, n + size, dtype="<u4").tobytes())
        for n, size in enumerate(lengths)
    ]


def concatenate_token_ids(pieces, offset_column):
    ids = b""
    for piece in sorted(pieces, key=lambda piece: piece[offset_column]):
        assert (
            4 * piece[offset_column] == len(ids)
            and 4 * piece["length"] == len(piece["ids"]) > 0
        )
        ids += piece["ids"]
    return ids


def unpack_documents(pieces):
    documents = group_by(pieces, lambda piece: (piece["doc_id"], piece["copy"]))
    return [
        (doc_id, concatenate_token_ids(doc_pieces, "start"))
        for (doc_id, _), doc_pieces in documents.items()
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizer_output(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [
        None,
        "",
        " \n",
        generate_prose(1, 40_000),
        "It's ΟΔΟΣ ́e x\x1cy\x85z\x0b12,5%  😀",
    ]
    texts += ["a<|endoftext|>b <|startoftext|>", " ", "\0"]
    ids_df = create_df(spark, enumerate(texts)).select(
        token_ids(spark, col("text"), path, 1)
    )
    tokenizer = Tokenizer.from_file(path)
    for text, (ids,) in zip(texts, collect_rows(ids_df), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, 1]


def test_tiers_are_filled_and_steps_are_balanced(spark):
    rng = random.Random(5)
    settings = Packing((32, 64, 256), step_tokens=2048, cell_pieces=1500)
    docs = make_tokenised_docs(
        int(rng.lognormvariate(3.3, 1.2)) + 1 for _ in range(4000)
    )
    packed_df = pack_documents(
        create_df(spark, docs, TOKENISED_SCHEMA), col("ids"), settings
    )
    pieces = collect_dicts(packed_df)
    assert_same_rows(unpack_documents(pieces), docs)
    extra_splits = [p for p in pieces if p["start"] % 256]
    assert len(extra_splits) < 0.05 * len(docs)

    sequences = group_by(pieces, lambda piece: (piece["sequence_id"], piece["tier"]))
    assert sorted(sequence_id for sequence_id, _ in sequences) == list(
        range(len(sequences))
    )
    padding = [
        tier - len(concatenate_token_ids(sequence, "offset")) // 4
        for (_, tier), sequence in sequences.items()
    ]
    assert min(padding) == 0 and sum(pad_length > 0 for pad_length in padding) <= 3

    steps = group_by(pieces, lambda piece: (piece["step_id"], piece["tier"]))
    assert sorted(step_id for step_id, _ in steps) == list(range(len(steps)))
    for tier in settings.tiers:
        *full_steps, _ = (steps[key] for key in sorted(steps) if key[1] == tier)
        assert {
            len({p["sequence_id"] for p in step}) * tier for step in full_steps
        } == {2048}
        costs = [sum(p["length"] ** 2 for p in step) for step in full_steps]
        assert pstdev(costs) < 0.03 * fmean(costs)

    shuffled_df = create_df(spark, docs[::-1], TOKENISED_SCHEMA).repartition(3)
    assert_same_rows(
        pack_documents(shuffled_df, col("ids"), settings), collect_rows(packed_df)
    )


@pytest.mark.parametrize(
    "lengths", [[1100] * 40, [1], [300_000, 2048, 2049, 256]], ids=len
)
def test_at_most_one_sequence_is_padded_without_short_documents(spark, lengths):
    docs = make_tokenised_docs(lengths)
    pieces = collect_dicts(
        pack_documents(create_df(spark, docs, TOKENISED_SCHEMA), col("ids"))
    )
    assert_same_rows(unpack_documents(pieces), docs)
    capacity = sum(tier for _, tier in {(p["sequence_id"], p["tier"]) for p in pieces})
    assert 0 <= capacity - sum(lengths) < 2048


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = [(1, b"aaaabbbb")] * 3 + [(None, b"cccc")]
    rows = [(*doc, "x", "y") for doc in (*docs, (2, None), (3, b""))]
    docs_df = create_df(spark, rows, f"{TOKENISED_SCHEMA}, row string, start string")
    packed_df = pack_documents(docs_df, col("ids"))
    assert_same_rows(unpack_documents(collect_dicts(packed_df)), docs)


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(pack_documents(create_df(spark, [], TOKENISED_SCHEMA), col("ids")))
        == []
    )
