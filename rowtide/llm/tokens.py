"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library."""

from collections.abc import Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, concat, lit
from tokenizers import Tokenizer

from rowtide.llm.columns import text_bytes
from rowtide.llm.tasks import iter_chunks, iter_rows
from rowtide.llm.words import Words

ID_BYTES = 4

_MAX_VOCABULARY_BYTES = 64 << 20
_MAX_CACHED_WORDS = 3_000_000
_BYTES_PER_BATCH = 4 << 20
_WORDS_PER_BATCH = 256
_SPACING_PROBE = " It's  a\ttest,\n\nof 12 (spaced) wörds .\r\n"


def token_ids(
    spark: SparkSession, text: Column, tokenizer_file: str, end_id: int
) -> Column:
    """Return the full text's token IDs followed by ``end_id``, packed as little-endian uint32.

    No special tokens are added, and null text is treated as empty. The tokenizer file is read on
    the driver and broadcast, so executors don't need access to it.
    """
    path = Path(tokenizer_file)
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to broadcast")
    broadcast = spark.sparkContext.broadcast(
        {"vocabulary": path.read_text(encoding="utf-8")}
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        # Python workers reuse broadcast values across tasks, so cache the encoder there.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(
                Tokenizer.from_str(broadcast.value["vocabulary"])
            )
        encode = broadcast.value["encoder"].encode
        chunks = iter_chunks(
            iter_rows([pa.record_batch({"text": texts})]), _BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [encode([text for (text,) in chunk]) for chunk in chunks]
        )

    ids = arrow_udf(encode_batch, "binary")(text_bytes(text))
    return concat(ids, lit(end_id.to_bytes(ID_BYTES, "little")))


class _Encoder:
    """Text encoder that caches token IDs per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        probe = [_SPACING_PROBE.encode()]
        can_encode_by_word = self._by_word(probe).equals(self._by_text(probe))
        self.encode = self._by_word if can_encode_by_word else self._by_text

    def _forget(self) -> None:
        """Reset the cache, which maps sorted word hashes to indices into ``_ids``."""
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids = pa.array([], pa.binary())

    def _by_text(self, texts: Sequence[bytes]) -> pa.Array:
        decoded = (text.decode(errors="replace") for text in texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return pa.array(
            (np.array(e.ids, "<u4").tobytes() for e in encodings), pa.binary()
        )

    def _by_word(self, texts: Sequence[bytes]) -> pa.Array:
        if len(self._hashes) > _MAX_CACHED_WORDS:
            self._forget()
        words = Words(texts)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        positions = np.searchsorted(self._hashes, hashes)
        is_new = positions == np.searchsorted(self._hashes, hashes, "right")
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        self._learn(words, word_indices[is_new], hashes[is_new], positions[is_new])
        entries = self._entries[positions + np.cumsum(is_new) - is_new]
        ids_by_text = pa.ListArray.from_arrays(
            words.bounds, self._ids.take(entries[inverse])
        )
        return pc.binary_join(ids_by_text, b"")

    def _learn(
        self,
        words: Words,
        word_indices: np.ndarray,
        hashes: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        spans = zip(
            words.starts[word_indices].tolist(), words.ends[word_indices].tolist()
        )
        decoded = (
            words.data[start:end].decode(errors="replace") for start, end in spans
        )
        encoded_batches = map(self._of_words, batched(decoded, _WORDS_PER_BATCH))
        self._hashes, self._entries, self._ids = (
            np.insert(self._hashes, positions, hashes),
            np.insert(
                self._entries, positions, len(self._ids) + np.arange(len(word_indices))
            ),
            pa.concat_arrays([self._ids, *encoded_batches]),
        )

    def _of_words(self, words: Sequence[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = ID_BYTES * np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), np.array(encoding.ids, "<u4"))
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])
