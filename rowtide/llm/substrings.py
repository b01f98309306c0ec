"""Exact substring deduplication using suffix automata built over reference shards.

The corpus is matched against itself. Scanning every document against every shard would be quadratic
in the corpus size, so the data is sharded such that each window of words maps to only one shard:

1. A window's *anchor* is its minimum-hash n-gram, where n is a third of the window size. Identical
   windows have identical anchors, so a window with a unique anchor can be skipped.
2. Every other window is routed to a shard keyed by the minimum *place* (a hash of the document and
   position bucket) of its anchor. Consecutive windows in the same shard form a *passage*.
3. A suffix automaton is built from each shard's reference passages. Passages are streamed through
   it to compute matching statistics, and the maximal spans of long enough matches are removed.
4. High-frequency anchors are sampled to bound the size of each shard's reference. The sample
   resolves the most common duplicates. Unmatched windows go through a second pass with the whole
   window as the anchor, where two places per anchor are enough for a complete reference.

Automata for the hottest shards are broadcast, up to a size budget. The rest are built in the tasks
that use them. Hashes are only used for routing: removing a word requires an exact byte match.
"""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    md5,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from rowtide.frames import lookup_join, named
from rowtide.llm.columns import (
    hint_shuffle_hash,
    nest_columns,
    text_bytes,
    unnest_columns,
)
from rowtide.llm.suffix_automaton import SuffixAutomaton
from rowtide.llm.tasks import Rows, iter_chunks, map_groups, map_rows, iter_rows
from rowtide.llm.words import Words, ngram_hashes, run_starts
from rowtide.storage.scratch import Workspace

_POSITION_BITS = 11
_BROADCAST_SHARDS = 256
_TEXT_COLUMNS = ("doc", "start", "text", "copies")
_ROUTE_COLUMNS = ("is_reference", "is_final", "shard")
_PASSAGE_COLUMNS = (*_TEXT_COLUMNS, "is_reference", "is_final")
_TEXT_SCHEMA = "doc binary, start long, text binary, copies long"
# Each row is either a span to remove (end is set) or a text with unresolved windows (end is null).
_MATCH_SCHEMA = f"{_TEXT_SCHEMA}, end long"


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``min_words`` is the window size. The other settings bound memory without affecting results.

    A shard's reference includes every occurrence of an anchor that appears at most
    ``anchor_occurrences`` times. ``broadcast_words`` caps the total size of the broadcast automata,
    and a task streams about ``lane_words`` words through each non-broadcast automaton.
    """

    min_words: int = 50
    anchor_occurrences: int = 32
    broadcast_words: int = 100_000
    lane_words: int = 500_000

    def __post_init__(self) -> None:
        if min(self.min_words, self.anchor_occurrences, self.lane_words) < 1:
            raise ValueError("windows, shards and lanes need a positive size")


def remove_repeated_substrings(
    docs: DataFrame,
    settings: SubstringDedupSettings = SubstringDedupSettings(),
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that is repeated within a row or across rows.

    Returns all rows and columns with the cleaned text, plus ``n_removed`` (word count) and
    ``removed_spans`` (zero-based, end-exclusive word indices), overwriting columns of those names.
    All occurrences are removed, so duplicate rows at least one window long lose all their words.
    Words are split on ASCII whitespace and compared exactly, and the remaining text keeps its
    spacing. Null, blank and short texts are unchanged. No ID column is required, and empty input
    produces empty output.
    """
    text = text_bytes(named(text_column))
    doc_hash = unhex(md5(text))
    full_texts = docs.select(doc_hash, lit(0).cast("long"), text, lit(1).cast("long"))
    with Workspace(docs.sparkSession, "substrings") as workspace:
        spans_by_doc = _find_repeated_spans(
            workspace, full_texts.toDF(*_TEXT_COLUMNS), settings
        ).groupBy("doc")
        spans = workspace.result(
            spans_by_doc.agg(collect_list(struct("start", "end")).alias("spans"))
        )

    original_text = col("row")[text_column]
    result_type = "struct<text: binary, spans: array<struct<start: long, end: long>>>"
    affected_text = when(col("spans").isNotNull(), original_text.cast("binary"))
    cleaned_df = lookup_join(
        nest_columns(docs, doc=doc_hash), hint_shuffle_hash(spans), ["doc"]
    ).select(
        "row",
        arrow_udf(_remove_spans, result_type)(affected_text, "spans").alias("cut"),
    )
    output_columns = {
        text_column: coalesce(col("cut.text").cast("string"), original_text),
        "n_removed": expr(
            "aggregate(cut.spans, 0L, (n, span) -> n + span.end - span.start)"
        ),
        "removed_spans": col("cut.spans"),
    }
    return unnest_columns(cleaned_df, output_columns)


def _find_repeated_spans(
    workspace: Workspace, texts: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    window = settings.min_words
    limit = settings.anchor_occurrences
    within_limit = col("occurrences") <= limit
    is_min_or_max = expr("place IN (least_place, greatest_place)")
    # Place values are hashes, so this samples about limit / 4 occurrences however many there are.
    is_sampled = F.abs(col("place") / 2.0**63) * col("occurrences") < limit / 4
    is_reference = within_limit | is_min_or_max | is_sampled
    by_anchor = _route_to_shards(
        workspace, texts, window, (window + 2) // 3, is_reference, is_final=within_limit
    )
    matches = _scan_passages(workspace, by_anchor, settings)
    unresolved = matches.filter("end IS NULL").select(*_TEXT_COLUMNS)
    if not unresolved.isEmpty():
        by_window = _route_to_shards(
            workspace, unresolved, window, window, is_min_or_max, is_final=lit(True)
        )
        matches = matches.union(_scan_passages(workspace, by_window, settings))
    return matches.filter("end IS NOT NULL")


def _scan_passages(
    workspace: Workspace, passages: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    shard_sizes = workspace.store(_shard_sizes(passages))
    hot_automata = _build_hot_shard_automata(passages, shard_sizes, settings)
    automata = passages.sparkSession.sparkContext.broadcast(hot_automata)
    matches = workspace.store(
        _match_by_shard(passages, shard_sizes, automata, settings)
    )
    automata.unpersist()
    return matches


def _route_to_shards(
    workspace: Workspace,
    texts: DataFrame,
    window: int,
    anchor_words: int,
    is_reference: Column,
    is_final: Column,
) -> DataFrame:
    """Extract windows with repeated anchors as passages and assign each passage a ``shard``.

    A passage is final if its shard's reference is sufficient to detect all of its duplicates.
    Passages from identical documents are collapsed into one row and counted in ``copies``.
    """
    schema = "doc binary, start long, copies long, anchor long, first int, end int"
    anchors = workspace.store(
        texts.mapInArrow(partial(_find_anchors, window, anchor_words), schema)
    )
    bucket_hash = xxhash64(
        "doc", shiftright(col("start") + col("first"), _POSITION_BITS)
    )
    bucketed_anchors = anchors.withColumn("place", bucket_hash)
    anchor_stats = bucketed_anchors.groupBy("anchor").agg(
        F.sum("copies").alias("occurrences"),
        F.min("place").alias("least_place"),
        F.max("place").alias("greatest_place"),
    )
    route_fields = zip((is_reference, is_final, col("least_place")), _ROUTE_COLUMNS)
    route = struct(
        "first", "end", *(column.alias(name) for column, name in route_fields)
    )
    routes = workspace.store(
        lookup_join(
            bucketed_anchors,
            anchor_stats.filter("occurrences > 1"),
            ["anchor"],
            "inner",
        )
        .groupBy("doc", "start")
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    routed_texts = texts.join(hint_shuffle_hash(routes), ["doc", "start"]).select(
        *_TEXT_COLUMNS,
        *(f"routes.{name}" for name in ("first", "end", *_ROUTE_COLUMNS)),
    )
    schema = f"{_TEXT_SCHEMA}, is_reference boolean, is_final boolean, shard long, n_words long"
    passages = map_rows(routed_texts, partial(_merge_windows, window), schema)
    group_keys = [name for name in passages.columns if name != "copies"]
    return workspace.store(
        passages.groupBy(group_keys).agg(F.sum("copies").alias("copies"))
    )


def _find_anchors(
    window: int, anchor_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per range of windows ``[first, end)`` that share an anchor occurrence."""
    for chunk in iter_chunks(iter_rows(batches)):
        docs, starts, texts, copies = zip(*chunk)
        words = Words(texts)
        text_ids = words.owners()
        ngrams = ngram_hashes(words.hashes(), anchor_words)
        anchor_positions = _sliding_argmin(ngrams, window - anchor_words + 1)
        window_starts = np.flatnonzero(
            text_ids[: len(anchor_positions)] == text_ids[window - 1 :]
        )
        run_offsets = run_starts(anchor_positions[window_starts])
        first_windows = window_starts[run_offsets]
        run_text_ids = text_ids[first_windows]
        first = first_windows - words.bounds[run_text_ids]
        yield pa.record_batch(
            {
                "doc": pa.array(docs).take(run_text_ids),
                "start": np.array(starts)[run_text_ids],
                "copies": np.array(copies)[run_text_ids],
                "anchor": ngrams[anchor_positions[first_windows]].view(np.int64),
                "first": first.astype(np.int32),
                "end": (first + np.diff(run_offsets, append=len(window_starts))).astype(
                    np.int32
                ),
            }
        )


def _sliding_argmin(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``size`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < size:
        step = min(span, size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & index_mask).astype(np.int64)


def _merge_windows(window: int, rows: Rows) -> Rows:
    """Merge consecutive windows with the same route into passages. Passages share no windows."""
    for chunk in iter_chunks(rows):
        words = Words([row[2] for row in chunk])
        for base, (doc, start, _, copies, *routes) in zip(words.bounds.tolist(), chunk):
            merged: list[list] = []
            for first, end, *route in zip(*routes):
                if merged and merged[-1][1:] == [first, *route]:
                    merged[-1][1] = end
                else:
                    merged.append([first, end, *route])
            for first, end, *route in merged:
                last = end + window - 2
                text = words.data[words.starts[base + first] : words.ends[base + last]]
                yield doc, start + first, text, copies, *route, last - first + 1


def _shard_sizes(passages: DataFrame) -> DataFrame:
    return passages.groupBy("shard").agg(
        F.sum("n_words").alias("streamed_words"),
        F.sum(when(col("is_reference"), col("n_words"))).alias("reference_words"),
    )


def _build_hot_shard_automata(
    passages: DataFrame, shard_sizes: DataFrame, settings: SubstringDedupSettings
) -> dict[int, bytes]:
    """Build serialised automata for the shards with the most streamed words, within the budget."""
    budget, hot_shards = settings.broadcast_words, []
    candidates = shard_sizes.filter(col("reference_words") <= budget)
    for shard in candidates.orderBy(desc("streamed_words"), "shard").take(
        _BROADCAST_SHARDS
    ):
        if shard.reference_words <= budget:
            budget -= shard.reference_words
            hot_shards.append(shard.shard)

    def build_and_serialise(rows: list[tuple]) -> Rows:
        yield rows[0][-1], pickle.dumps(
            tuple(_build_automaton(row[:-1] for row in rows))
        )

    reference_df = passages.filter(col("is_reference") & col("shard").isin(hot_shards))
    keyed_df = reference_df.select(
        col("shard").alias("key"), *_PASSAGE_COLUMNS, "shard"
    )
    return dict(
        map_groups(
            keyed_df, ["key"], build_and_serialise, "shard long, automaton binary"
        ).collect()
    )


def _match_by_shard(
    passages: DataFrame,
    shard_sizes: DataFrame,
    automata: Broadcast,
    settings: SubstringDedupSettings,
) -> DataFrame:
    """Match each passage against its shard's automaton."""

    def match_broadcast(rows: Rows) -> Rows:
        cache: dict[int, SuffixAutomaton] = {}
        for shard, *passage in rows:
            if shard not in cache:
                cache[shard] = SuffixAutomaton(*pickle.loads(automata.value[shard]))
            yield from _match_passages(cache[shard], [passage], settings.min_words)

    def build_and_match(rows: list[tuple]) -> Rows:
        automaton = _build_automaton(passage for *passage, _ in rows)
        streamed = (passage for *passage, is_streamed in rows if is_streamed)
        return _match_passages(automaton, streamed, settings.min_words)

    is_broadcast = col("shard").isin(list(automata.value))
    map_side_df = passages.filter(is_broadcast).select("shard", *_PASSAGE_COLUMNS)
    # Salt skewed shards into lanes: match each passage in one, and replicate the reference to all.
    skewed_shards = shard_sizes.filter(col("streamed_words") > settings.lane_words)
    num_salts = coalesce(ceil(col("streamed_words") / settings.lane_words), lit(1))
    salt = pmod(xxhash64("doc", "start"), num_salts)
    reference_salts = when(col("is_reference"), sequence(lit(0), num_salts - 1))
    salted_df = (
        passages.filter(~is_broadcast)
        .join(skewed_shards, "shard", "left")
        .withColumn("lane", explode(reference_salts.otherwise(array(salt))))
        .select(
            "shard",
            "lane",
            *_PASSAGE_COLUMNS,
            (col("lane") == salt).alias("is_streamed"),
        )
    )
    return map_rows(map_side_df, match_broadcast, _MATCH_SCHEMA).union(
        map_groups(salted_df, ["shard", "lane"], build_and_match, _MATCH_SCHEMA)
    )


def _build_automaton(passages: Iterable) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        (text.split(), copies)
        for _, _, text, copies, is_reference, _ in passages
        if is_reference
    )


def _match_passages(
    automaton: SuffixAutomaton, passages: Iterable, window: int
) -> Rows:
    for doc, offset, text, copies, _, is_final in passages:
        words, start = text.split(), 0
        is_matched = [
            length >= window for length in automaton.matching_statistics(words)
        ]
        for is_duplicate, windows in groupby(is_matched[window - 1 :]):
            next_start = start + len(list(windows))
            end = next_start + window - 1
            if is_duplicate:
                yield doc, offset + start, None, None, offset + end
            elif not is_final:
                yield doc, offset + start, b" ".join(words[start:end]), copies, None
            start = next_start


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the given word spans and their trailing whitespace from each text."""
    results = []
    for text, text_spans in iter_rows(
        [pa.record_batch({"text": texts, "spans": spans})]
    ):
        merged_spans = _merge_spans(
            (span["start"], span["end"]) for span in text_spans or ()
        )
        if merged_spans:
            offsets = np.append(Words([text]).starts - 1, len(text))
            bounds = [0, *offsets[np.ravel(merged_spans)].tolist(), len(text)]
            text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            text = text.rstrip() if bounds[-2] == bounds[-1] else text
        results.append((text, merged_spans))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.array(
        results, pa.struct({"text": pa.binary(), "spans": pa.list_(span_type)})
    )
