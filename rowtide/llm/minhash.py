"""Near-duplicate detection with MinHash LSH, verifying every match on the full shingle sets.

1. Compute a MinHash signature for each document and split it into bands. Documents with identical
   shingle sets are collapsed to one representative.
2. Group documents that share a band into a *neighbourhood*, keyed by its minimum id (the hub).
3. Split each neighbourhood into slightly overlapping blocks of bounded size. A task compares a
   block's signatures, verifies candidate pairs by exact Jaccard similarity, and emits a spanning
   forest.
4. Find connected components with alternating large-star and small-star steps.
5. In multi-block neighbourhoods, compare documents that are still in different components across
   blocks, so no candidate is missed. Large clusters of near duplicates have already merged by
   then, so their cost is linear rather than quadratic.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rowtide.frames import lookup_join, semi_join, named
from rowtide.llm.columns import (
    hint_shuffle_hash,
    nest_columns,
    text_bytes,
    unnest_columns,
)
from rowtide.llm.tasks import Rows, iter_chunks, map_groups, map_rows
from rowtide.llm.words import Words, ngram_hashes, mix64, combine_hashes, run_starts
from rowtide.operators.graphs import find_connected_components
from rowtide.storage.scratch import Workspace

_SHINGLES_PER_BATCH = 256
_BRIDGES_PER_BLOCK = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` per cent. The default bands have a false-negative rate of five in a million at
    80% similarity; lower thresholds need fewer ``band_rows``. Each block holds about
    ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    block_shingles: int = 250_000
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows, self.block_shingles) < 1:
            raise ValueError("shingles, bands and blocks need a positive size")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    @property
    def hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching signature values required for an exact check.

        This is five standard deviations below the expected count for a pair at the threshold.
        """
        threshold = self.percent / 100
        return (
            self.hashes * threshold
            - 5 * (self.hashes * threshold * (1 - threshold)) ** 0.5
        )


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.
    ``component_id`` is the minimum id in the component, and that document is the one kept.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a
    single shingle; null or blank text has no shingles and matches nothing. A row with a null id
    matches nothing, has a null component and is kept. Duplicate rows get the same result. If an id
    has several different texts, the minimum text is used to match it against other shingle sets.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(
        named(id_column).cast("long").alias("id"),
        text_bytes(named(text_column)).alias("text"),
    )
    with Workspace(docs.sparkSession, "minhash") as workspace:
        schema = "id long, n_shingles long, digest binary, bands array<long>"
        sketches = workspace.store(
            map_rows(texts, _Sketcher(settings).sketch_rows, schema)
        )
        distinct_sketches = workspace.store(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min("id").alias("id"),
                *(first(n).alias(n) for n in ("n_shingles", "bands")),
            )
        )
        components = _with_component(
            distinct_sketches,
            _find_components(workspace, texts, distinct_sketches, settings),
        )
        labelled = lookup_join(
            sketches, components.select("digest", "component"), ["digest"]
        )
        return workspace.result(
            labelled.selectExpr(
                "id AS doc_id",
                "n_shingles",
                "coalesce(component, id) AS component_id",
                "coalesce(component = id, true) AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns, one row per id."""
    id_flags = (
        find_near_duplicates(docs, settings, id_column, text_column)
        .filter("doc_id IS NOT NULL")
        .groupBy(col("doc_id").alias("id"))
        .agg(bool_or("kept").alias("kept"), (count("*") > 1).alias("is_repeated"))
    )
    rows = nest_columns(docs, id=named(id_column).cast("long"))
    excluded_ids = id_flags.filter("is_repeated OR NOT kept").select("id")
    deduplicated = lookup_join(
        rows, hint_shuffle_hash(excluded_ids), ["id"], "left_anti"
    )
    duplicate_ids = id_flags.filter("is_repeated AND kept").select("id")
    if not duplicate_ids.isEmpty():
        min_text_row = min_by("row", text_bytes(col("row")[text_column])).alias("row")
        deduplicated = deduplicated.unionByName(
            semi_join(rows, duplicate_ids).groupBy("id").agg(min_text_row)
        )
    return unnest_columns(deduplicated, {})


def _find_components(
    workspace: Workspace, texts: DataFrame, sketches: DataFrame, settings: MinHash
) -> DataFrame:
    """Map each distinct shingle set (``node``) to its component's minimum id (``least``).

    Nodes that are themselves the minimum are omitted.
    """
    members = _build_neighbourhoods(workspace, sketches, settings)
    candidates = workspace.store(
        semi_join(texts, hint_shuffle_hash(members.select("id").distinct()))
        .groupBy("id")
        .agg(F.min("text").alias("text"))
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_texts = tiles.join(candidates, "id").select(
            "hub", "tile.*", "component", "text"
        )
        verify_tile = partial(_spanning_links, _Sketcher(settings))
        return workspace.store(
            map_groups(
                tile_texts, ["hub", "a", "b"], verify_tile, "high long, low long"
            )
        )

    block_counts = members.groupBy("hub").agg(
        _block_count(col("weight"), settings).alias("blocks")
    )
    intra_block_edges = find_edges(
        _assign_blocks(lookup_join(members, block_counts, ["hub"]), settings)
    )
    components = find_connected_components(intra_block_edges, workspace)
    multi_block_hubs = block_counts.filter("blocks > 1").select("hub")
    if multi_block_hubs.isEmpty():
        return components
    multi_block_members = workspace.store(
        _with_component(semi_join(members, multi_block_hubs), components)
    )
    cross_block_edges = find_edges(
        _build_cross_component_tiles(workspace, multi_block_members, settings)
    )
    if cross_block_edges.isEmpty():
        return components
    return find_connected_components(cross_block_edges.union(components), workspace)


def _build_neighbourhoods(
    workspace: Workspace, sketches: DataFrame, settings: MinHash
) -> DataFrame:
    """Return ``hub``, ``id`` and ``weight`` such that sketches sharing a band also share a hub."""
    weight = (col("n_shingles") + settings.hashes).alias("weight")
    banded = sketches.select("id", weight, explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(
        F.min("id").alias("hub"), F.max("id").alias("last")
    )
    collisions = lookup_join(
        banded, buckets.filter("hub < last").drop("last"), ["band"], "inner"
    )
    members = workspace.store(collisions.select("hub", "id", "weight").distinct())
    # A near-duplicate cluster spans several hubs; one pointer-jumping step merges nearly all.
    parents = members.groupBy(col("id").alias("hub")).agg(F.min("hub").alias("parent"))
    merged = lookup_join(members, parents, ["hub"]).selectExpr(
        "parent AS hub", "id", "weight"
    )
    return workspace.store(merged.distinct())


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", coalesce("least", "id")).drop("least")


def _block_count(weight: Column, settings: MinHash) -> Column:
    return coalesce(ceil(F.sum(weight) / settings.block_shingles), lit(0))


def _assign_blocks(members: DataFrame, settings: MinHash) -> DataFrame:
    """Hash-partition neighbourhoods into blocks, replicating a few members to a second block.

    The replicas connect a near-duplicate cluster across blocks, even if its hub is dissimilar.
    """
    is_bridge = (
        f"pmod(xxhash64(id), {settings.block_shingles}) < {_BRIDGES_PER_BLOCK} * weight"
    )
    primary, secondary = (f"pmod(xxhash64(id, hub, {salt}), blocks)" for salt in (1, 2))
    blocks = (
        f"array_distinct(array({primary}, IF({is_bridge}, {secondary}, {primary})))"
    )
    assigned = members.selectExpr("hub", "id", f"explode({blocks}) AS a")
    return assigned.selectExpr(
        "hub", "id", "id AS component", "struct(a, a AS b) AS tile"
    )


def _build_cross_component_tiles(
    workspace: Workspace, members: DataFrame, settings: MinHash
) -> DataFrame:
    """Build tiles (block pairs) that cover every pair of neighbours in different components.

    Neighbourhoods with the same largest component (the core) are merged. Core blocks are numbered
    after non-core blocks, and every tile includes at least one non-core block.
    """
    largest_components = (
        members.groupBy("hub", "component")
        .count()
        .groupBy("hub")
        .agg(
            expr("max(struct(count, component)).component AS core"),
            count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    merged = workspace.store(
        lookup_join(members, largest_components, ["hub"], "inner")
        .selectExpr("core AS hub", "id", "weight", "component")
        .distinct()
    )
    is_core = col("component") == col("hub")
    block_counts = merged.groupBy("hub").agg(
        _block_count(when(~is_core, col("weight")), settings).alias("outside"),
        _block_count(when(is_core, col("weight")), settings).alias("inside"),
    )
    core_block = col("outside") + pmod(xxhash64("id"), "inside")
    block = when(is_core, core_block).otherwise(pmod(xxhash64("id"), "outside"))
    n_paired_blocks = col("outside") + when(is_core, 0).otherwise(col("inside"))
    return (
        lookup_join(merged, block_counts, ["hub"])
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn(
            "tile", expr("struct(least(block, partner) a, greatest(block, partner) b)")
        )
    )


class _Sketcher:
    """Computes shingle sets and signatures within a task. Shingles are stored as 64-bit hashes."""

    def __init__(self, settings: MinHash):
        self.settings = settings
        rng = np.random.default_rng(settings.seed)
        self._factors, self._terms = rng.integers(
            0, 2**64, (2, settings.hashes), np.uint64
        )

    def shingle_sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingles of each text."""
        shingle_size = self.settings.shingle_words
        words = Words([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, shingle_size)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                yield ngram_hashes(hashes[start:end], end - start)
            else:
                sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
                yield sorted_shingles[run_starts(sorted_shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set.

        Uses multiply-add-shift hashes, a strongly universal family on 32-bit keys.
        """
        keys = shingles[:, None] >> np.uint64(32)
        min_hashes = np.full(self.settings.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_BATCH):
            values = keys[start : start + _SHINGLES_PER_BATCH] * self._factors
            values += self._terms
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def sketch_rows(self, rows: Rows) -> Rows:
        """Yield each document's id, shingle count, shingle set digest and band hashes.

        The digest and band hashes are null if the document has no id or no shingles.
        """
        for chunk in iter_chunks(rows):
            ids, texts = zip(*chunk)
            for doc_id, shingles in zip(ids, self.shingle_sets(texts)):
                if doc_id is None or not len(shingles):
                    yield doc_id, len(shingles), None, None
                    continue
                digest = shingles.sum().tobytes() + mix64(shingles).sum().tobytes()
                salted_hashes = combine_hashes(self._terms, self.signature(shingles))
                bands = salted_hashes.reshape(self.settings.bands, -1).sum(axis=1)
                yield doc_id, len(shingles), digest, bands.view(np.int64)


def _spanning_links(
    sketcher: _Sketcher, tile: list[tuple[int, bytes]]
) -> set[tuple[int, int]]:
    """Return edges from a tile's components to the minimum id reachable via verified matches."""
    components, texts = zip(*tile)
    shingle_sets = list(sketcher.shingle_sets(texts))
    signatures = np.stack([sketcher.signature(shingles) for shingles in shingle_sets])
    verifier = _ShingleSets(shingle_sets, sketcher.settings.percent)
    labels = np.array(components)
    for doc in range(1, len(shingle_sets)):
        candidates = np.flatnonzero(labels[:doc] != labels[doc])
        match_counts = (signatures[candidates] == signatures[doc]).sum(axis=1)
        ranking = np.argsort(-match_counts)
        candidates = candidates[
            ranking[match_counts[ranking] >= sketcher.settings.least_agreement]
        ]
        # Check the best candidate first: if it matches, the rest of its component can be skipped.
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[labels[batch] != labels[doc]]
            if len(batch) and len(matches := verifier.linked(doc, batch)):
                labels_to_merge = np.append(labels[matches], labels[doc])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return {(old, new) for old, new in zip(components, labels.tolist()) if old != new}


class _ShingleSets:
    """A tile's shingle sets, dictionary-encoded for vectorised one-to-many comparison."""

    def __init__(self, shingle_sets: list[np.ndarray], percent: int):
        self._percent = percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
        self._codes = np.split(codes, np.cumsum(self._sizes)[:-1])
        self._is_marked = np.zeros(len(vocabulary), dtype=bool)

    def linked(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose Jaccard similarity to ``doc`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._is_marked[self._codes[doc]] = True
        hits = np.flatnonzero(
            self._is_marked[np.concatenate([self._codes[i] for i in candidates])]
        )
        self._is_marked[self._codes[doc]] = False
        intersection = np.diff(np.searchsorted(hits, np.cumsum(sizes)), prepend=0)
        union = sizes + self._sizes[doc] - intersection
        return candidates[
            (intersection > 0) & (100 * intersection >= self._percent * union)
        ]
