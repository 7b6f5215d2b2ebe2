"""Clustering region profiles into ranked tiers.

Profiles are standardised, split into ``k`` groups by k-means (least total
within-group squared distance, best of several k-means++ starts), ranked by
mean HDI minus mean poverty, and labelled ``Klaster <rank>`` with a colour.

All starts advance together: every Lloyd step is one Spark job in which
each point is assigned, for every start at once, to its nearest centre, and
each task adds up its points for each start and cluster. Only centres and
these sums travel between the driver and the executors, so the point table
is never joined or collected. Random
draws come from hashes of (key, seed, start, step), so a recomputed
partition draws the same numbers whatever its row order.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelatlas.session import materialize
from panelatlas.settings import Columns, Settings

FEATURES = ("ipm_mean", "kemiskinan_mean", "ipm_trend", "kemiskinan_trend")


#: Points that one task of a k-means step takes at least; each task returns a row for each start and cluster.
STEP_POINTS = 5_000
#: Points that a k-means step compares with all centres at a time, few enough for the processor's cache.
BLOCK_POINTS = 512


class ClusteringError(ValueError):
    """The profiles cannot be clustered as asked."""


def assemble_features(profiles: DataFrame, cols: Columns = Columns(),
                      features=FEATURES) -> DataFrame:
    """The clustering features of each profile as one array, in a fixed
    order; the latest values are not features."""
    return profiles.select(cols.key, F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def standardize(assembled: DataFrame, cols: Columns = Columns(), dims: int = len(FEATURES)) -> DataFrame:
    """Z-scores with the population standard deviation over all rows; a
    feature with zero deviation scores 0 everywhere."""
    st = assembled.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(dims)],
        *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(dims)],
    ).first()
    zs = []
    for i in range(dims):
        m, s = st[f"m{i}"], st[f"s{i}"]
        x = F.col("features")[i]
        zs.append(F.lit(0.0) if not s else (x - F.lit(m)) / F.lit(s))
    return assembled.select(cols.key, F.array(*zs).alias("z"))


def _num(x: float) -> str:
    return f"{float(x)!r}D"


def _array_sql(values) -> str:
    """SQL text of a (nested) array literal of doubles."""
    if isinstance(values, (list, tuple)):
        return "array(" + ", ".join(_array_sql(v) for v in values) + ")"
    return _num(values)


def _nearest_in(z: str, centres: str) -> str:
    """SQL for struct(d, j) of the centre in the array ``centres`` nearest to
    ``z``, ties to the smaller index.

    Centres enter as one array literal that generated code references rather
    than inlines, so every step of a fit reuses the same compiled code.
    """
    dist = f"aggregate(zip_with({z}, c, (a, b) -> (a - b) * (a - b)), 0D, (acc, x) -> acc + x)"
    return f"array_min(transform({centres}, (c, j) -> named_struct('d', {dist}, 'j', j)))"


def _nearest_sql(z: str, centres, dims: int) -> str:
    return _nearest_in(z, _array_sql([list(c)[:dims] for c in centres]))


def _nearest(z: str, centres, dims: int) -> Column:
    return F.expr(_nearest_sql(z, centres, dims))


def _uniform_sql(key: str, seed: int, start: int, step: int) -> str:
    """A draw in (0, 1] from a hash of the key and the draw's coordinates."""
    return (f"((pmod(xxhash64(`{key}`, {int(seed)}, {int(start)}, {int(step)}), 9007199254740992L)"
            f" + 1.0D) / 9007199254740992.0D)")


def _kmeanspp_init(points: DataFrame, key: str, k: int, seed: int, n_init: int, dims: int):
    """k-means++ starts for ``n_init`` runs, drawn in ``k`` passes.

    The first centre is a uniform draw; each next centre is drawn with
    probability proportional to the squared distance to the nearest centre
    chosen so far, using an exponential race (the smallest -ln(u) / D^2
    wins), which is exact: each task returns its winner for each start.
    """
    centres: list = [[] for _ in range(n_init)]
    for step in range(k):
        chosen = np.array(centres).reshape(n_init, step, dims)

        def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            winners: dict = {}
            for batch in batches:
                x, u = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(-1, n) for c, n in (("z", dims), ("u", n_init)))
                for s in range(n_init if len(x) else 0):
                    d2 = np.min([((x - c) ** 2).sum(1) for c in chosen[s]], axis=0) if step else np.ones(len(x))
                    # Points already chosen (distance 0) cannot be drawn again.
                    r = np.divide(-np.log(u[:, s]), d2, out=np.full(len(x), np.inf), where=d2 > 0)
                    i = r.argmin()
                    if r[i] < np.inf:
                        winners[s] = min(winners.get(s, (np.inf, [])), (float(r[i]), x[i].tolist()))
            columns = [list(winners), [r for r, _ in winners.values()], [z for _, z in winners.values()]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.list_(pa.float64())))], ["s", "r", "z"])

        draws = ", ".join(_uniform_sql(key, seed, s, step) for s in range(n_init))
        best: dict = {}
        for row in points.selectExpr("z", f"array({draws}) AS u").mapInArrow(race, "s long, r double, z array<double>").collect():
            best[row.s] = min(best.get(row.s, (np.inf, [])), (row.r, row.z))
        if len(best) < n_init:
            raise ClusteringError(f"fewer than {k} distinct profiles to cluster")
        for s, (_, z) in best.items():
            centres[s].append(z)
    return centres


def _pack(z: DataFrame, dims: int) -> DataFrame:
    """The coordinates of all points, spread evenly and packed into blocks of
    bytes, so that a step over them reads no single rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("z").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            blocks = [np.ascontiguousarray(x[i : i + BLOCK_POINTS].T).tobytes() for i in range(0, len(x), BLOCK_POINTS)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["block"])

    tasks = min(z.count() // STEP_POINTS, z.sparkSession.sparkContext.defaultParallelism)
    return materialize(z.select("z").repartition(max(1, tasks)).mapInArrow(pack, "block binary"))


def _lloyd_step(blocks: DataFrame, centres: dict, dims: int):
    """One assignment and update for each active start, in one job.

    Each task returns its sums, at most one row for each start and cluster.
    Starts may have different numbers of centres. Returns {start: {cluster:
    (count, sums, sse)}}.
    """
    # Starts with more centres come first: those with a centre j are the first having[j].
    active = sorted(centres, key=lambda s: -len(centres[s]))
    having = [sum(len(c) > j for c in centres.values()) for j in range(len(centres[active[0]]))]
    table = [np.array([centres[s][j] for s in active[:n]]) for j, n in enumerate(having)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(active), len(table), dims + 2))
        for block in (b for batch in batches for b in batch.column("block").to_pylist()):
            x = np.frombuffer(block).reshape(dims, -1)
            weights = np.vstack([np.ones(x.shape[1]), x]).T
            best = np.full((len(active), x.shape[1]), np.inf)
            near = np.zeros(best.shape, np.int8 if len(table) < 128 else np.int64)
            for j, c in enumerate(table):
                d = (x[0] - c[:, :1]) ** 2
                for i in range(1, dims):
                    d += (x[i] - c[:, i : i + 1]) ** 2
                np.copyto(near[: len(c)], j, where=d < best[: len(c)])
                np.minimum(best[: len(c)], d, out=best[: len(c)])
            for j, n in enumerate(having):
                member = (near[:n] == j).astype(float)
                total[:n, j, [0, *range(2, dims + 2)]] += member @ weights
                total[:n, j, 1] += np.einsum("sp,sp->s", member, best[:n])
        s, j = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(s), pa.array(j), pa.array(total[s, j].tolist(), pa.list_(pa.float64()))], ["s", "j", "sums"])

    sums: dict = {}
    for r in blocks.mapInArrow(add_up, "s long, j long, sums array<double>").collect():
        sums[r.s, r.j] = sums.get((r.s, r.j), 0) + np.array(r.sums)
    out: dict = {s: {} for s in active}
    for (s, j), (count, sse, *x) in sums.items():
        out[active[s]][j] = (float(count), [float(v) for v in x], float(sse))
    return out


def _advance(groups: dict, old, k: int):
    """New centres (means of members; an empty cluster keeps its centre),
    largest coordinate move, inertia and whether all clusters have members."""
    new = [[x / groups[j][0] for x in groups[j][1]] if j in groups else old[j] for j in range(k)]
    largest = max(abs(a - b) for c0, c1 in zip(old, new) for a, b in zip(c0, c1))
    return new, largest, sum(g[2] for g in groups.values()), len(groups) == k


def kmeans_fits(z: DataFrame, key: str, ks: tuple[int, ...], seed: int = 42, n_init: int = 10,
                max_iter: int = 300, tol: float = 1e-12, dims: int = len(FEATURES)) -> dict:
    """For each number of clusters in ``ks``, the best of ``n_init`` k-means++
    starts by total within-cluster squared distance: {k: (centres, inertia)}.

    All starts for all numbers advance in the same jobs, each until no centre moves
    by more than ``tol`` in any coordinate: a fixed point, where every point is
    nearest its own cluster's mean. A start that reaches centres another one has had
    is given up, as both end alike. A best start that still moves after ``max_iter``
    steps is returned with a warning.
    """
    # The draws fail with ClusteringError when there are fewer distinct points than clusters.
    # A start for fewer clusters begins with the same draws.
    drawn = _kmeanspp_init(z, key, max(ks), seed, n_init, dims)
    active = {(k, s): centres[:k] for k in ks for s, centres in enumerate(drawn)}
    blocks = _pack(z, dims)
    ended: dict = {}
    met: dict = {}
    for n in range(1, max_iter + 1):
        step = _lloyd_step(blocks, active, dims)
        for s in list(active):
            active[s], largest, sse, full = _advance(step[s], active[s], s[0])
            state = s[0], tuple(sorted(tuple(round(x, 9) + 0.0 for x in c) for c in active[s]))
            if largest <= tol or n == max_iter:
                ended[s] = (active.pop(s), sse, full, largest <= tol)
            elif met.setdefault(state, s) != s:
                del active[s]
        if not active:
            break
    blocks.unpersist()
    best = {}
    for k in ks:
        usable = [(sse, s) for s, (_, sse, full, _) in ended.items() if full and s[0] == k]
        if not usable:
            raise ClusteringError(f"no start produced {k} non-empty clusters")
        sse, s = min(usable)
        if not ended[s][3]:
            warnings.warn(f"the best k-means start still moves after {max_iter} steps", stacklevel=2)
        best[k] = ended[s][0], sse
    return best


def kmeans_fit(z: DataFrame, key: str, k: int = 4, seed: int = 42, n_init: int = 10,
               max_iter: int = 300, tol: float = 1e-12, dims: int = len(FEATURES)):
    """Centres and inertia of the best start for one number of clusters."""
    return kmeans_fits(z, key, (k,), seed, n_init, max_iter, tol, dims)[k]


def compare_cluster_counts(z: DataFrame, ks: tuple[int, ...] = tuple(range(2, 9)), cols: Columns = Columns(),
                           s: Settings = Settings(), dims: int = len(FEATURES)) -> DataFrame:
    """The best clustering for each number of clusters, one row per group.

    ``size``, ``centre`` (mean z) and ``sse`` (sum of squared distances to it)
    describe the group; ``explained`` is the share of the profiles' total squared
    distance from their common mean that the clustering removes.
    """
    z = materialize(z)
    fits = kmeans_fits(z, cols.key, (1, *ks), s.seed, s.n_init, s.max_iter)
    groups = _lloyd_step(_pack(z, dims), {k: centres for k, (centres, _) in fits.items()}, dims)
    total = fits[1][1]
    rows = [(k, j, int(count), [x / count for x in sums], sse, 1 - sum(g[2] for g in groups[k].values()) / total)
            for k in ks for j, (count, sums, sse) in sorted(groups[k].items())]
    return z.sparkSession.createDataFrame(rows, "k int, group_no int, size long, centre array<double>, sse double, explained double")


def assign(z: DataFrame, key: str, centres, dims: int = len(FEATURES)) -> DataFrame:
    """Each point's nearest centre as ``cluster_raw`` (ties to the smaller
    number); a narrow map over the points."""
    n = _nearest("z", centres, dims)
    return z.select(key, n["j"].cast("int").alias("cluster_raw"))


def kmeans_best_of_starts(z: DataFrame, cols: Columns = Columns(), s: Settings = Settings()) -> DataFrame:
    """Cluster numbers of the best of ``s.n_init`` seeded k-means++ starts."""
    z = materialize(z)
    centres, _ = kmeans_fit(z, cols.key, s.k, s.seed, s.n_init, s.max_iter)
    return assign(z, cols.key, centres)


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Add ``_rank``, the 0-based position of each row in ``order``.

    The rows are range-partitioned on the order, each partition numbers its
    rows, and a partition's offset is the row count of the partitions before
    it (one small aggregate), so no task ever holds more than its range.
    """
    n_parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(
        df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id())
    )
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for p, n in counts:
        offsets[p] = acc
        acc += n
    off = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
                       F.col("_part")) if offsets else F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return ranged.withColumn("_rank", off + local).drop("_part")


def kmeans_quantile_init(z: DataFrame, cols: Columns = Columns(), k: int = 4, steps: int = 10,
                         dims: int = len(FEATURES), digits: int = 9) -> DataFrame:
    """Deterministic clustering for reproducible checks.

    Profiles are ordered by s = round(z[0] - z[1], 9), then key, and cut into
    ``k`` bands of equal count (earlier bands take one extra); band b starts
    centre b at its members' mean, rounded to 9 places. Then ``steps`` Lloyd
    steps: assign to the nearest centre (ties to the smaller number) and move
    each centre to its members' rounded mean, an empty group keeping its
    centre. Returns the last assignment and each point's squared distance to
    its centre at that assignment.
    """
    key = cols.key
    zz = materialize(z)
    n = zz.count()
    if n < k:
        raise ClusteringError(f"fewer than {k} profiles")
    ranked = global_rank(zz.withColumn("_s", F.round(F.col("z")[0] - F.col("z")[1], digits)),
                         [F.col("_s"), F.col(key)])
    q, r = divmod(n, k)
    cut = r * (q + 1)
    band = F.when(F.col("_rank") < cut, F.floor(F.col("_rank") / (q + 1))).otherwise(
        F.lit(r) + F.floor((F.col("_rank") - cut) / max(q, 1)))
    starts = (
        ranked.groupBy(band.cast("int").alias("b"))
        .agg(*[F.round(F.avg(F.col("z")[i]), digits).alias(f"x{i}") for i in range(dims)])
        .collect()
    )
    centres = [[0.0] * dims for _ in range(k)]
    for row in starts:
        centres[row.b] = [row[f"x{i}"] for i in range(dims)]
    for step in range(steps):
        if step == steps - 1:
            break
        rows = (
            zz.select("z", _nearest("z", centres, dims)["j"].alias("j"))
            .groupBy("j")
            .agg(*[F.round(F.avg(F.col("z")[i]), digits).alias(f"x{i}") for i in range(dims)])
            .collect()
        )
        for row in rows:
            centres[row.j] = [row[f"x{i}"] for i in range(dims)]
    near = _nearest("z", centres, dims)
    return zz.select(key, near["j"].cast("int").alias("cluster_raw"), near["d"].alias("d2"))


def attach_clusters(profiles: DataFrame, assigned: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """Every profile with its cluster number, null where not clustered."""
    return profiles.join(assigned.select(cols.key, "cluster_raw"), cols.key, "left")


def rank_clusters(attached: DataFrame, cols: Columns = Columns()) -> DataFrame:
    """One row per cluster: size, unscaled mean indicators, score and rank.

    Score is mean HDI minus mean poverty of the members; rank 1 is the
    highest score, ties going to the cluster holding the smallest key. The
    ranking window spans only ``k`` rows.
    """
    good, bad = f"{cols.good_metric}_mean", f"{cols.bad_metric}_mean"
    stats = (
        attached.where(F.col("cluster_raw").isNotNull())
        .groupBy("cluster_raw")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.avg(good).alias(good),
            F.avg(bad).alias(bad),
            F.min(cols.key).alias("_min_key"),
        )
        .withColumn("score", F.col(good) - F.col(bad))
    )
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "_min_key"))
    return stats.withColumn("rank", rank.cast("int")).drop("_min_key")


def label_tiers(attached: DataFrame, ranks: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Add ``cluster`` (``Klaster <rank>`` or no-data) and ``cluster_color``.

    The rank table has ``k`` rows, so broadcasting it is bounded."""
    palette = F.array(*[F.lit(c) for c in s.palette])
    r = F.broadcast(ranks.select("cluster_raw", "rank"))
    j = attached.join(r, "cluster_raw", "left")
    return j.withColumns(
        {
            "cluster": F.when(F.col("rank").isNotNull(),
                              F.concat(F.lit(s.label_prefix), F.col("rank").cast("string")))
            .otherwise(F.lit(s.no_data_label)),
            "cluster_color": F.coalesce(F.try_element_at(palette, F.col("rank")), F.lit(s.no_data_color)),
        }
    ).drop("rank")


def tier_table(ranks: DataFrame, cols: Columns = Columns(), s: Settings = Settings()) -> DataFrame:
    """Rank, label, colour, size and unscaled means of each tier."""
    palette = F.array(*[F.lit(c) for c in s.palette])
    good, bad = f"{cols.good_metric}_mean", f"{cols.bad_metric}_mean"
    return ranks.select(
        "rank",
        F.concat(F.lit(s.label_prefix), F.col("rank").cast("string")).alias("label"),
        F.try_element_at(palette, F.col("rank")).alias("color"),
        F.col("size").cast("long").alias("size"),
        good,
        bad,
        "score",
    )


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Profiles per tier label, no-data included, largest first."""
    return tiers.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "cluster")

