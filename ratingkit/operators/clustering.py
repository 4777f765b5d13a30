"""Clustering the most-rated movies by how users rate them.

The input is long and sparse: one cell per (user, movie) of the popular core.
Every step works on that long form, so no movie's or user's vector is ever
gathered into one row, and the work spreads over users as the data grows.

* distances come from a self-join of the cells on ``user_id``; a core user has
  at most one cell per core movie, so each user emits a bounded number of
  pairs, which partial aggregation sums before the shuffle;
* complete linkage runs in rounds of small Spark steps over the table of
  cluster-to-cluster linkages; each round finds the next merges that cannot
  interact, reads them (at most one row per cluster) and rewrites the linkages
  of the merged clusters; each new table is checkpointed to the session's
  checkpoint folder, so the lineage never grows;
* k-means is Lloyd's algorithm on the long form: centres are long tables of
  (cluster, user, value), and distances use ``|x|^2 + |c|^2 - 2 x.c`` with the
  dot products from a join on ``user_id``.

One-row values (thresholds, counts, the centre norms) enter the plans as
scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit import workspace
from ratingkit.functions.text import remove_first, truncate_label

INF = float("inf")


def popular_core(cells: DataFrame, n_movies: int = 25, min_movies: int = 25) -> DataFrame:
    """Cells of the most-rated movies by the users who rated at least ``min_movies`` of them.

    ``cells`` holds one current rating per (user_id, movie_id).  Core movies
    are those with at least as many cells as the ``n_movies``-th most-rated
    movie, so ties may add movies.
    """
    counts = cells.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    threshold = counts.orderBy(F.desc("n")).limit(n_movies).agg(F.min("n")).scalar()
    core_movies = workspace.store(counts.where(F.col("n") >= threshold).select("movie_id"), "core_movies")
    on_core = cells.join(core_movies, "movie_id")
    # A user has at most one cell per core movie, so this window's groups stay small.
    per_user = on_core.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    return per_user.where(F.col("_n") >= min_movies).select("movie_id", "user_id", "rating")


def movie_labels(core: DataFrame, movies: DataFrame, width: int = 20) -> DataFrame:
    """Display labels: the title without its first ': Episode', cut to ``width`` characters."""
    ids = core.select("movie_id").distinct()
    titled = ids.join(movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select("movie_id", truncate_label(remove_first(F.col("title"), ": Episode"), width).alias("label"))


def double_center(core: DataFrame) -> DataFrame:
    """Subtract each user's mean, then each movie's mean of the result; missing cells are skipped."""
    by_user = core.withColumn("v1", F.col("rating") - F.avg("rating").over(Window.partitionBy("user_id")))
    # A movie's cells grow with the data, so its mean is a partial aggregation joined back.
    movie_mean = by_user.groupBy("movie_id").agg(F.avg("v1").alias("_m"))
    return by_user.join(movie_mean, "movie_id").select(
        "movie_id", "user_id", (F.col("v1") - F.col("_m")).alias("value")
    )


def pairwise_distances(cells: DataFrame, item: str, over: str, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """Euclidean distance between every pair of ``item`` values over the ``over`` values they share.

    The sum of squares over the n_common shared entries is scaled by
    U / n_common, U being the number of distinct ``over`` values, as R's
    ``dist`` does for missing entries.  Pairs sharing nothing get a null
    distance.  One row per pair with ``a < b``.
    """
    x = cells.select(F.col(item).alias("_i"), F.col(over).alias("_o"), F.col("value").alias("_v"))
    left = x.select(F.col("_i").alias(a), "_o", F.col("_v").alias("_va"))
    right = x.select(F.col("_i").alias(b), "_o", F.col("_v").alias("_vb"))
    shared = (
        left.join(right, "_o")
        .where(F.col(a) < F.col(b))
        .groupBy(a, b)
        .agg(
            F.count(F.lit(1)).alias("n_common"),
            F.sum((F.col("_va") - F.col("_vb")) ** 2).alias("_s"),
        )
    )
    n_over = x.agg(F.count_distinct("_o")).scalar()
    ids = x.select("_i").distinct()
    # Every pair of items is an output row; the item set is the small core, not the data.
    pairs = ids.select(F.col("_i").alias(a)).join(ids.select(F.col("_i").alias(b)), F.col(a) < F.col(b))
    full = pairs.join(shared, [a, b], "left")
    n_common = F.coalesce(F.col("n_common"), F.lit(0)).cast("bigint")
    distance = F.when(n_common > 0, F.sqrt(F.col("_s") * n_over / n_common))
    return full.select(a, b, n_common.alias("n_common"), distance.alias("distance"))


def movie_distances(centered: DataFrame) -> DataFrame:
    return pairwise_distances(centered, "movie_id", "user_id", "movie_a", "movie_b")


def complete_linkage(distances: DataFrame, a: str, b: str, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Agglomerative clustering with complete linkage.

    ``distances`` holds one row per pair ``a < b`` with a ``distance`` (null is
    infinite); ``items`` holds the ids (column ``id``).  A cluster is named by
    its smallest id; each step merges the pair with the smallest linkage, ties
    going to the smallest (left, right) names.

    Merges are made in rounds.  Sort the linkages by (linkage, left, right)
    and take the longest prefix whose pairs share no cluster: every other
    linkage of those clusters sorts after the prefix, and merging only raises
    a linkage, so the prefix pairs are exactly the next merges, in order.

    Returns the merges (step, left, right, height, size) and the leaves
    (id, leaf_path), where sorting leaves by ``leaf_path`` gives the
    dendrogram's leaf order.
    """
    spark = distances.sparkSession
    workspace.checkpoint_root(spark)
    links = workspace.store(
        distances.select(
            F.col(a).alias("ca"),
            F.col(b).alias("cb"),
            F.coalesce(F.col("distance"), F.lit(INF)).alias("d"),
            F.lit(1).alias("na"),
            F.lit(1).alias("nb"),
        ),
        "linkage",
    )
    leaves = items.select("id", F.col("id").alias("cluster"), F.array().cast("array<int>").alias("leaf_path"))
    remaining = items.count() - 1
    done = 0
    merges = []
    while done < remaining:
        picked = _round_merges(links)
        steps = F.create_map(
            *[x for i, (_, ca, cb, _) in enumerate(picked) for x in (F.array(F.lit(ca), F.lit(cb)), F.lit(done + i + 1))]
        )
        step = F.element_at(steps, F.array("ca", "cb"))
        merges.append(
            links.where(step.isNotNull()).select(
                step.cast("int").alias("step"),
                F.col("ca").alias("left"),
                F.col("cb").alias("right"),
                F.col("d").alias("height"),
                (F.col("na") + F.col("nb")).cast("int").alias("size"),
            )
        )
        done += len(picked)
        rename = F.create_map(*[x for _, ca, cb, _ in picked for x in (F.lit(cb), F.lit(ca))])
        side = F.create_map(*[x for _, ca, cb, _ in picked for x in (F.lit(ca), F.lit(0), F.lit(cb), F.lit(1))])
        size = F.create_map(*[x for _, ca, cb, n in picked for x in (F.lit(ca), F.lit(n), F.lit(cb), F.lit(n))])
        if done < remaining:
            links = _merge_round(links, rename, size).checkpoint()
        bit = F.element_at(side, F.col("cluster"))
        leaves = leaves.select(
            "id",
            F.coalesce(F.element_at(rename, F.col("cluster")), F.col("cluster")).alias("cluster"),
            F.when(bit.isNotNull(), F.concat(F.array(bit), F.col("leaf_path"))).otherwise(F.col("leaf_path")).alias(
                "leaf_path"
            ),
        )
    if merges:
        merged = merges[0]
        for m in merges[1:]:
            merged = merged.unionByName(m)
    else:
        merged = spark.createDataFrame([], "step int, left bigint, right bigint, height double, size int")
    merged = workspace.store(merged, "linkage_merges")
    leaves = workspace.store(leaves.select("id", "leaf_path"), "linkage_leaves")
    return merged, leaves


def _round_merges(links: DataFrame) -> list[tuple]:
    """The (linkage, left, right, size) of the next merges, in order.

    Each cluster's linkages are ranked by (linkage, left, right).  A pair is
    in the prefix when it ranks first for both of its clusters and sorts
    before the smallest second-ranked linkage of any cluster, which is where
    the first pair sharing a cluster with an earlier one sits.
    """
    key = F.struct("d", "ca", "cb")
    ends = links.select(F.explode(F.array("ca", "cb")).alias("c"), key.alias("k"), (F.col("na") + F.col("nb")).alias("n"))
    # A cluster has one linkage per other cluster, so each window group is bounded by the cluster count.
    ranked = ends.withColumn("_r", F.row_number().over(Window.partitionBy("c").orderBy("k"))).where(F.col("_r") <= 2)
    per_pair = ranked.groupBy("k").agg(
        F.count_if(F.col("_r") == 1).alias("firsts"),
        F.max(F.col("_r") == 2).alias("second"),
        F.first("n").alias("n"),
    )
    summary = per_pair.agg(
        F.min(F.when(F.col("second"), F.col("k"))).alias("stop"),
        F.collect_list(F.when(F.col("firsts") == 2, F.struct("k", "n"))).alias("clean"),
    ).first()
    stop = summary["stop"]
    picked = []
    for c in summary["clean"]:
        k = (c["k"]["d"], c["k"]["ca"], c["k"]["cb"])
        if stop is None or k < (stop["d"], stop["ca"], stop["cb"]):
            picked.append((*k, int(c["n"])))
    return sorted(picked)


def _merge_round(links: DataFrame, rename: Column, size: Column) -> DataFrame:
    """Linkages after a round: names mapped to the merged clusters, the largest linkage kept per new pair."""
    ra = F.coalesce(F.element_at(rename, F.col("ca")), F.col("ca"))
    rb = F.coalesce(F.element_at(rename, F.col("cb")), F.col("cb"))
    sa = F.coalesce(F.element_at(size, F.col("ca")), F.col("na"))
    sb = F.coalesce(F.element_at(size, F.col("cb")), F.col("nb"))
    renamed = links.select(ra.alias("ra"), rb.alias("rb"), "d", sa.alias("sa"), sb.alias("sb")).where(
        F.col("ra") != F.col("rb")
    )
    first_low = F.col("ra") < F.col("rb")
    oriented = renamed.select(
        F.least("ra", "rb").alias("ca"),
        F.greatest("ra", "rb").alias("cb"),
        "d",
        F.when(first_low, F.col("sa")).otherwise(F.col("sb")).alias("na"),
        F.when(first_low, F.col("sb")).otherwise(F.col("sa")).alias("nb"),
    )
    return oriented.groupBy("ca", "cb").agg(F.max("d").alias("d"), F.first("na").alias("na"), F.first("nb").alias("nb"))


def cut_tree(merges: DataFrame, items: DataFrame, groups: int = 5) -> DataFrame:
    """Apply merges 1 to k - groups and name each group by its smallest id.

    Each applied merge points ``right`` at ``left``; every pointer goes to a
    smaller id, so the root of an id is its group's name.  Roots are found by
    pointer jumping, which halves the remaining path length each pass.
    """
    k = items.count()
    applied = merges.where(F.col("step") <= k - groups)
    parent = items.select("id").join(
        applied.select(F.col("right").alias("id"), F.col("left").alias("p")), "id", "left"
    ).select("id", F.coalesce(F.col("p"), F.col("id")).alias("p"))
    parent = workspace.store(parent, "tree_parent")
    while True:
        up = parent.select(F.col("id").alias("p"), F.col("p").alias("pp"))
        jumped = parent.join(up, "p", "left").select("id", "p", F.coalesce(F.col("pp"), F.col("p")).alias("pp"))
        jumped = workspace.store(jumped, "tree_parent")
        if jumped.where(F.col("p") != F.col("pp")).isEmpty():
            return jumped.select(F.col("id").alias("movie_id"), F.col("pp").alias("cluster"))
        parent = jumped.select("id", F.col("pp").alias("p"))


def kmeans(
    cells: DataFrame, k: int = 5, seed: int = 10, max_iter: int = 10, item: str = "movie_id", over: str = "user_id"
) -> DataFrame:
    """Lloyd's k-means of items as vectors over ``over`` values, missing entries as zero.

    The starting centres are k distinct items picked by a seeded hash.  Each
    pass assigns every item to its nearest centre (ties to the smaller
    cluster number) and moves each centre to the mean of its members; it stops
    when no item changes cluster or after ``max_iter`` assignments.
    """
    x = workspace.store(
        cells.select(F.col(item).alias("i"), F.col(over).alias("o"), F.col("value").alias("v")), "kmeans_cells"
    )
    norms = x.groupBy("i").agg(F.sum(F.col("v") ** 2).alias("xx"))
    ids = x.select("i").distinct()
    starts = ids.orderBy(F.xxhash64(F.lit(seed), F.col("i")), "i").limit(k)
    starts = starts.withColumn("c", (F.row_number().over(Window.orderBy(F.xxhash64(F.lit(seed), F.col("i")), "i")) - 1))
    centres = workspace.store(x.join(starts, "i").select("c", "o", "v"), "kmeans_centres")
    assign = None
    for _ in range(max_iter):
        new_assign = workspace.store(_assign(x, norms, ids, centres), "kmeans_assign")
        if assign is not None:
            changed = new_assign.join(assign.withColumnRenamed("c", "c0"), "i").where(F.col("c") != F.col("c0"))
            if changed.isEmpty():
                assign = new_assign
                break
        assign = new_assign
        centres = workspace.store(_centres(x, assign), "kmeans_centres")
    return assign.select(F.col("i").alias(item), F.col("c").cast("int").alias("cluster"))


def _assign(x: DataFrame, norms: DataFrame, ids: DataFrame, centres: DataFrame) -> DataFrame:
    c_cells = centres.select("c", "o", F.col("v").alias("v_c"))
    dots = x.join(c_cells, "o").groupBy("i", "c").agg(F.sum(F.col("v") * F.col("v_c")).alias("dot"))
    dot_maps = dots.groupBy("i").agg(F.map_from_entries(F.collect_list(F.struct("c", "dot"))).alias("dots"))
    centre_norms = centres.groupBy("c").agg(F.sum(F.col("v") ** 2).alias("cc"))
    all_centres = centre_norms.agg(F.sort_array(F.collect_list(F.struct("c", "cc")))).scalar()
    per_item = ids.join(norms, "i", "left").join(dot_maps, "i", "left").withColumn("_cs", all_centres)

    def dist(c: Column) -> Column:
        dot = F.coalesce(F.element_at(F.coalesce(F.col("dots"), F.create_map().cast("map<int,double>")), c["c"]), F.lit(0.0))
        return F.struct((F.coalesce(F.col("xx"), F.lit(0.0)) + c["cc"] - 2 * dot).alias("d"), c["c"].alias("c"))

    best = F.array_min(F.transform(F.col("_cs"), dist))
    return per_item.select("i", best["c"].alias("c"))


def _centres(x: DataFrame, assign: DataFrame) -> DataFrame:
    sizes = assign.groupBy("c").agg(F.count(F.lit(1)).alias("m"))
    sums = x.join(assign, "i").groupBy("c", "o").agg(F.sum("v").alias("s"))
    return sums.join(sizes, "c").select("c", "o", (F.col("s") / F.col("m")).alias("v"))


def high_variance_users(centered: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` users whose centred values have the largest sample standard deviation."""
    sd = centered.groupBy("user_id").agg(F.stddev_samp("value").alias("sd")).where(F.col("sd").isNotNull())
    top = sd.orderBy(F.desc("sd"), "user_id").limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("sd"), "user_id")).cast("int").alias("position"), "user_id", "sd"
    )


def heatmap_cells(centered: DataFrame, users: DataFrame) -> DataFrame:
    """The chosen users' centred values, standardized within each movie."""
    x = centered.join(users.select("user_id"), "user_id")
    stats = x.groupBy("movie_id").agg(F.avg("value").alias("_m"), F.stddev_samp("value").alias("_s"))
    z = F.when(F.col("_s").isNotNull() & (F.col("_s") != 0), (F.col("value") - F.col("_m")) / F.col("_s"))
    return x.join(stats, "movie_id").select("movie_id", "user_id", z.alias("z"))


def leaf_order(leaves: DataFrame, axis: str) -> DataFrame:
    """Positions 1..n of the leaves in dendrogram order."""
    w = Window.orderBy("leaf_path", "id")
    return leaves.select(
        F.lit(axis).alias("axis"), F.row_number().over(w).cast("int").alias("position"), F.col("id")
    )


def tiled_matrix(core: DataFrame, width: int = 1000) -> DataFrame:
    """The movie-by-user rating matrix in tiles of user ids.

    Users are split into blocks of ``width`` consecutive ids.  For each movie
    and block, ``user_ids`` lists every core user of the block in ascending
    order and ``ratings`` gives the movie's rating for each, null where the
    user has no cell.  Every row is bounded by the block width, however many
    users the core holds.
    """
    block = F.floor(F.col("user_id") / width).cast("bigint")
    cells = core.withColumn("block", block)
    block_users = cells.groupBy("block").agg(F.sort_array(F.collect_set("user_id")).alias("user_ids"))
    movie_cells = cells.groupBy("movie_id", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("user_id", "rating"))).alias("_r")
    )
    joined = movie_cells.join(block_users, "block")
    ratings = F.transform(F.col("user_ids"), lambda u: F.element_at(F.col("_r"), u))
    return joined.select("movie_id", "block", "user_ids", ratings.alias("ratings"))
