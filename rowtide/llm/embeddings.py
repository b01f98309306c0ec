"""Near-duplicate vector detection using sorted random-hyperplane LSH (Charikar, 2002).

Each pass sorts the vectors by a hash key of concatenated random hyperplane signs and compares each
vector with those in a sliding window. Vectors that share a key prefix form a bucket. If a bucket is
larger than the window, the window extends to its end, so dense buckets don't lose neighbours.

The sorted vectors are split into blocks, and each task compares at most two blocks (a *tile*). A
pair is counted in the first pass in which it shares a bucket, which a task can determine from the
two vectors alone. Tasks can therefore emit counts and a spanning forest. Only *cross-bucket* pairs,
which fall within a window but never share a bucket, are emitted individually; the miss rate bounds
their expected fraction of the links.

Identical vectors are deduplicated first. Vectors within half the threshold angle of a cluster
centroid form a *clique*: by the triangle inequality they are all linked, so their links are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from rowtide.frames import lookup_join, named, union_all
from rowtide.operators.graphs import find_connected_components
from rowtide.operators.ordered import SlicedWindow
from rowtide.storage.scratch import Workspace

_KEY_BITS = 32
_PASSES_PER_BATCH = 4
_ROWS_PER_BATCH = 256
_MIN_SAMPLED_CLUSTER_SIZE = 4
_NO_CLIQUE = -1
_LINKS_SCHEMA = "point long, partner long, n_links long, high long, low long"


@dataclass(frozen=True)
class ProjectionPasses:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``window`` is the minimum window size and ``block_size`` the number of vectors per block. The
    number of passes is derived from the vector count so that a link at the threshold is missed with
    probability at most ``miss_rate``. Cluster centroids are estimated from ``sample_size`` vectors,
    purely as a performance optimization.
    """

    threshold: float = 0.9
    miss_rate: float = 1e-4
    window: int = 512
    block_size: int = 2048
    sample_size: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")
        if min(self.window, self.block_size) < 1:
            raise ValueError("windows and blocks need a positive size")

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the prefix length that puts roughly ``window`` unrelated vectors in each bucket."""
        return min(max(1, (num_vectors // self.window).bit_length()), _KEY_BITS)

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to meet ``miss_rate`` for a pair at the threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


class _HyperplaneHasher:
    """Hashes vectors with random hyperplanes, which each task regenerates from the seed."""

    def __init__(self, settings: ProjectionPasses, num_vectors: int):
        self.passes = settings.passes(num_vectors)
        self.prefix_bits = settings.prefix_bits(num_vectors)
        self._seed = settings.seed
        self._planes = np.zeros(0)

    def keys(self, unit_vectors: np.ndarray, bits: int) -> np.ndarray:
        """Return the leading ``bits`` bits of the hash key for each pass and vector.

        Rounding to integers makes the dot products exact, so every task computes the same signs.
        """
        if self._planes.shape != (
            shape := (self.passes, _KEY_BITS, unit_vectors.shape[1])
        ):
            self._planes = np.rint(
                np.random.default_rng(self._seed).normal(0, 2**10, shape)
            )
        quantized = np.rint(unit_vectors * 2**20)
        bit_weights = 1 << np.arange(bits)[::-1]
        return np.stack(
            [(quantized @ planes[:bits].T > 0) @ bit_weights for planes in self._planes]
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: ProjectionPasses = ProjectionPasses(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.

    Cosine similarity is computed in double precision between vectors of the same dimension. Each
    connected component is identified by its smallest id, and that vector is kept. A vector that is
    null, empty or zero, or contains a null or non-finite value, has no links. A row with a null id
    has no links or component and is kept. Duplicate rows count as links to each other. Other
    columns are ignored, and empty input produces an empty result.
    """
    vector = named(vector_column)
    vec_id = named(id_column).cast("long")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = vec_id.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    rows = vectors.select(vec_id.alias("id"), when(is_valid, vector).alias("vector"))
    with Workspace(vectors.sparkSession, "projections") as workspace:
        distinct_vectors = workspace.store(
            rows.filter("vector IS NOT NULL")
            .groupBy("vector")
            .agg(F.min("id").alias("id"), count("*").alias("copies"))
            .withColumns(
                {"point": monotonically_increasing_id(), "size": size("vector")}
            )
        )
        points = workspace.store(
            distinct_vectors.withColumn(
                "clique", _assign_clique(distinct_vectors, settings)
            )
        )
        links = _run_passes(workspace, points, settings).unionByName(
            _link_within_cliques(points)
        )
        components = find_connected_components(
            links.filter("high > low"), workspace
        ).withColumnRenamed("node", "id")
        vector_results = (
            points.join(
                links.groupBy("point").agg(F.sum("n_links").alias("n")), "point", "left"
            )
            .join(components, "id", "left")
            .selectExpr(
                "vector",
                "copies - 1 + coalesce(n, 0) AS n",
                "coalesce(least, id) AS root",
            )
        )
        return workspace.result(
            lookup_join(rows, vector_results, ["vector"]).selectExpr(
                "id AS vec_id",
                "coalesce(n, 0) AS n_links",
                "coalesce(root, id) AS component_id",
                "coalesce(root = id, true) AS kept",
            )
        )


def _run_passes(
    workspace: Workspace, points: DataFrame, settings: ProjectionPasses
) -> DataFrame:
    """Return the links from all passes, run in small batches to limit shuffle disk usage."""
    num_vectors = points.count()
    hashes = _HyperplaneHasher(settings, num_vectors)

    def compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _find_tile_links(
            settings, hashes, *(part.as_py() for part in key[1:]), tile
        )

    windowed_points = workspace.store(
        points.join(_windows(workspace, points, hashes, settings.window), "point")
    )
    tiles = _tiles(windowed_points, settings.block_size)
    groups = (
        tiles.filter(col("pass").isin(*pass_numbers)).groupBy("size", "pass", "a", "b")
        for pass_numbers in batched(range(hashes.passes), _PASSES_PER_BATCH)
    )
    links = union_all(
        workspace.store(group.applyInArrow(compare_tile, _LINKS_SCHEMA))
        for group in groups
    )
    cross_bucket_links = links.filter("partner IS NOT NULL").distinct()
    return links.filter("partner IS NULL").union(cross_bucket_links).drop("partner")


def _assign_clique(points: DataFrame, settings: ProjectionPasses) -> Column:
    """Return the index of the first centroid close to each point, or ``_NO_CLIQUE`` if none is."""
    sample = points.orderBy(xxhash64("vector")).limit(settings.sample_size).toArrow()
    # Cosine of half the threshold angle, plus an epsilon to guard against rounding error.
    min_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9
    centroids = {
        dim: _find_centroids(_directions(group["vector"].combine_chunks()), min_cosine)
        for dim, group in _group_by_dimension(sample)
    }

    def match_centroids(vectors: pa.Array) -> pa.Array:
        indices = np.arange(len(vectors))
        cliques = np.full(len(vectors), _NO_CLIQUE)
        columns = {"vector": vectors, "size": vectors.value_lengths(), "place": indices}
        for dim, group in _group_by_dimension(pa.record_batch(columns)):
            if centroids.get(dim):
                is_close = (
                    _directions(group["vector"]) @ np.stack(centroids[dim], 1)
                    >= min_cosine
                )
                cliques[group["place"]] = np.where(
                    is_close.any(1), is_close.argmax(1), _NO_CLIQUE
                )
        return pa.array(cliques)

    return arrow_udf(match_centroids, "long")("vector")


def _find_centroids(unit_vectors: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """Greedily cluster a sample and return the normalized centroids, largest cluster first."""
    is_near = unit_vectors @ unit_vectors.T >= min_cosine
    centroids = []
    while (cluster_sizes := is_near.sum(axis=1)).max() >= _MIN_SAMPLED_CLUSTER_SIZE:
        cluster = np.flatnonzero(is_near[cluster_sizes.argmax()])
        centroids.append(
            (total := unit_vectors[cluster].sum(axis=0)) / np.linalg.norm(total)
        )
        is_near[:, cluster] = is_near[:, unit_vectors @ centroids[-1] >= min_cosine] = (
            False
        )
    return centroids


def _link_within_cliques(points: DataFrame) -> DataFrame:
    members = points.filter(col("clique") != _NO_CLIQUE)
    clique_keys = ["size", "clique"]
    totals = members.groupBy(clique_keys).agg(
        F.sum("copies").alias("total"), F.min("id").alias("low")
    )
    return lookup_join(members, totals, clique_keys).selectExpr(
        "point", "total - copies AS n_links", "id AS high", "low"
    )


def _windows(
    workspace: Workspace, points: DataFrame, hashes: _HyperplaneHasher, window: int
) -> DataFrame:
    """Compute each point's rank, window bounds (``back``, ``reach``) and clique bounds (``first``,
    ``last``) for every pass. Members of a clique have contiguous ranks within a bucket.
    """
    hash_keys = points.mapInArrow(
        partial(_compute_hash_keys, hashes),
        "size int, pass int, clique long, key long, id long, point long",
    ).withColumn("prefix", shiftright("key", _KEY_BITS - hashes.prefix_bits))
    partition_keys = ["size", "pass"]
    sort_keys = ["prefix", "clique", "key", "id", "point"]
    # Materialize because range boundaries are sampled and must be the same for every consumer.
    partitioned = workspace.store(
        hash_keys.repartitionByRange(*partition_keys, *sort_keys).withColumn(
            "part", spark_partition_id()
        )
    )
    rank_window = SlicedWindow(partition_keys, sort_keys, [col("part")])
    ranked = workspace.store(
        rank_window.with_row_number(partitioned, "rank").drop("key", "id", "part")
    )
    clique_keys = [*partition_keys, "prefix", "clique"]
    bucket_window = Window.partitionBy(*partition_keys, "prefix")
    rank_bounds = (
        ranked.groupBy(clique_keys)
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .withColumns(
            {
                "start": F.min("first").over(bucket_window),
                "end": F.max("last").over(bucket_window),
            }
        )
    )
    window_start = greatest(least(col("rank") - window, "start"), lit(0)).alias("back")
    window_end = greatest(col("rank") + window, "end").alias("reach")
    windows = sort_array(
        collect_list(struct("pass", "rank", window_start, window_end, "first", "last"))
    )
    return (
        lookup_join(ranked, rank_bounds, clique_keys)
        .groupBy("point")
        .agg(windows.alias("windows"))
    )


def _compute_hash_keys(
    hashes: _HyperplaneHasher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, group in _group_by_dimension(batch):
            for pass_number, keys in enumerate(
                hashes.keys(_directions(group["vector"]), _KEY_BITS)
            ):
                yield pa.record_batch(
                    {
                        "size": group["size"],
                        "pass": np.full(len(group), pass_number, np.int32),
                        "clique": group["clique"],
                        "key": keys,
                        "id": group["id"],
                        "point": group["point"],
                    }
                )


def _tiles(points: DataFrame, block_size: int) -> DataFrame:
    """Replicate each point, per pass, to the block pairs ``a <= b`` that its window overlaps.

    Blocks in ``[inner, outer)`` belong entirely to one clique, so pairs of them are skipped.
    """
    rank_exprs = {
        "own": "rank",
        "lowest": "back",
        "highest": "reach",
        "inner": f"first + {block_size} - 1",
        "outer": "last + 1",
    }
    block, first_block, last_block, clique_start, clique_end = map(col, rank_exprs)

    def inclusive_range(first: Column, last: Column) -> Column:
        return when(first <= last, sequence(first, last)).otherwise(array())

    is_clique_block = (
        (col("clique") != _NO_CLIQUE) & (clique_start <= block) & (block < clique_end)
    )
    outside_blocks = concat(
        inclusive_range(first_block, clique_start - 1),
        inclusive_range(clique_end, last_block),
    )
    candidate_blocks = when(is_clique_block, outside_blocks).otherwise(
        inclusive_range(first_block, last_block)
    )
    return (
        points.selectExpr("*", "inline(windows)")
        .withColumns(
            {
                name: expr(f"({rank}) DIV {block_size}")
                for name, rank in rank_exprs.items()
            }
        )
        .withColumn("other", explode(candidate_blocks))
        .selectExpr(
            *points.drop("windows").columns,
            "pass",
            "rank",
            "reach",
            "least(own, other) AS a",
            "greatest(own, other) AS b",
        )
    )


def _find_tile_links(
    settings: ProjectionPasses,
    hashes: _HyperplaneHasher,
    number: int,
    a: int,
    b: int,
    tile: pa.Table,
) -> pa.Table:
    """Find the links within a tile's windows for pass ``number``.

    Links that first share a bucket in this pass are aggregated into one row per point, with a link
    count and a spanning edge. Each cross-bucket link produces one row per endpoint.
    """
    tile = tile.sort_by("rank").combine_chunks().to_batches()[0]
    unit_vectors = _directions(tile["vector"])
    points, ids, copies = (tile[name].to_numpy() for name in ("point", "id", "copies"))
    prefixes = _PrefixCache(hashes, unit_vectors)
    id_order = np.argsort(ids)
    nodes = np.argsort(id_order)
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    cross_bucket_links = [np.zeros((2, 0), np.int64)]
    for links in _find_window_links(settings, a, b, tile, unit_vectors):
        new_links = prefixes.apart(links, range(number))
        is_same_bucket = np.equal(*prefixes.of(new_links, number))
        cross_bucket_links.append(
            prefixes.apart(
                new_links[:, ~is_same_bucket], range(number + 1, hashes.passes)
            )
        )
        left, right = new_links[:, is_same_bucket]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        roots = _merge_components(roots, nodes[left], nodes[right])
    left, right = np.hstack(cross_bucket_links)
    src = np.append(left, right)
    dst = np.append(right, left)
    count_columns = [
        points,
        pa.nulls(len(ids), pa.int64()),
        n_links,
        ids,
        ids[id_order[roots[nodes]]],
    ]
    pair_columns = [points[src], points[dst], copies[dst], ids[src], ids[dst]]
    names = ["point", "partner", "n_links", "high", "low"]
    return pa.concat_tables(
        [
            pa.table(count_columns, names).filter(n_links > 0),
            pa.table(pair_columns, names),
        ]
    )


def _find_window_links(
    settings: ProjectionPasses,
    a: int,
    b: int,
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield verified links from each row of block ``a`` to later rows of ``b`` within its window."""
    ranks, window_ends, cliques = (
        tile[name].to_numpy() for name in ("rank", "reach", "clique")
    )
    end_of_a, start_of_b = np.searchsorted(ranks // settings.block_size, [a + 1, b])
    for left_start in range(0, end_of_a, _ROWS_PER_BATCH):
        left_end = min(left_start + _ROWS_PER_BATCH, end_of_a)
        right_start = max(left_start + 1, start_of_b)
        right_end = np.searchsorted(
            ranks, window_ends[left_start:left_end].max(), "right"
        )
        cosines = (
            unit_vectors[left_start:left_end] @ unit_vectors[right_start:right_end].T
        )
        right_cliques = cliques[right_start:right_end]
        is_candidate = (right_cliques == _NO_CLIQUE) | (
            right_cliques != cliques[left_start:left_end, None]
        )
        links = np.stack(np.nonzero((cosines >= settings.threshold) & is_candidate)) + [
            [left_start],
            [right_start],
        ]
        left, right = links
        yield links[:, (left < right) & (ranks[right] <= window_ends[left])]


class _PrefixCache:
    """Lazily computes and caches the hash prefixes of a tile's vectors for all passes."""

    def __init__(self, hashes: _HyperplaneHasher, unit_vectors: np.ndarray):
        self._hashes = hashes
        self._directions = unit_vectors
        self._known = np.full((hashes.passes, len(unit_vectors)), -1)

    def of(self, rows: np.ndarray, number: int) -> np.ndarray:
        """Return the hash prefixes of the given rows in pass ``number``."""
        if len(uncached := np.unique(rows[self._known[number][rows] < 0])):
            self._known[:, uncached] = self._hashes.keys(
                self._directions[uncached], self._hashes.prefix_bits
            )
        return self._known[number][rows]

    def apart(self, pairs: np.ndarray, pass_numbers: range) -> np.ndarray:
        """Return the pairs that don't share a prefix in any of the given passes."""
        for pass_number in pass_numbers:
            if pairs.size:
                pairs = pairs[:, np.not_equal(*self.of(pairs, pass_number))]
        return pairs


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges using union-find and return the smallest node in each node's component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for dim in pc.unique(rows["size"]).to_pylist():
        yield dim, rows.filter(pc.equal(rows["size"], dim))


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _directions(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors in double precision, scaling first to avoid overflow and underflow."""
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
