"""Co-viewing graph of titles: pairs with shared audiences and their clusters."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewstar.functions.keys import deal_by
from viewstar.session import reliable_checkpoint

MIN_SHARED_VIEWERS = 20
MAX_TITLES_PER_VIEWER = 500

# Viewer-title pairs that one task turns into title pairs, and how many of those it counts.
WATCHED_PER_TASK = 100_000
PAIRS_PER_TASK = 3_000_000


def viewer_titles(engagements: DataFrame, max_titles: int = MAX_TITLES_PER_VIEWER) -> DataFrame:
    """Distinct (user_id, content_id) pairs, without viewers of more than ``max_titles``.

    Shared and demo accounts that watch most of the catalogue say nothing
    about taste and would dominate every pair, so they are left out.
    """
    watched = engagements.where(F.col("user_id").isNotNull() & F.col("content_id").isNotNull())
    pairs = deal_by(watched.select("user_id", "content_id"), engagements.count(), "user_id").distinct()
    titles = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    return pairs.withColumn("titles", titles).where(F.col("titles") <= max_titles).drop("titles")


def shared_viewers(watched: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """(ContentA, ContentB, SharedViewers) for ContentA < ContentB: viewers of both titles.

    ``watched`` holds distinct viewer-title pairs; with ``among``, a table of
    ``content_id``, only those titles are paired. Viewers are dealt over parts with
    about ``WATCHED_PER_TASK`` of those and ``PAIRS_PER_TASK`` title pairs at most. A part counts its own pairs before
    they are shuffled, then as many tasks add the counts up, so that neither step
    holds more per task when there are more viewers.
    """
    n = F.count(F.lit(1))
    titles, pairs = watched.groupBy("user_id").agg(n.alias("n")).agg(F.sum("n"), F.sum(F.expr("n * (n - 1) / 2"))).first()
    cores = watched.sparkSession.sparkContext.defaultParallelism
    parts = max(cores, ceil((titles or 0) / WATCHED_PER_TASK), ceil((pairs or 0) / PAIRS_PER_TASK))
    if among is not None:
        watched = watched.join(among, "content_id", "left_semi")
    part = F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")
    viewers = (
        watched.withColumn("part", part)
        .repartitionById(parts, "part")
        .groupBy("part", "user_id")
        .agg(F.sort_array(F.collect_list("content_id")).alias("titles"))
    )
    first = viewers.select("part", "titles", F.posexplode("titles").alias("place", "ContentA"))
    later = F.slice("titles", F.col("place") + 2, F.size("titles"))
    counted = first.select("part", "ContentA", F.explode(later).alias("ContentB")).groupBy("part", "ContentA", "ContentB").agg(n.alias("viewers"))
    dealt = counted.drop("part").repartition(parts, "ContentA", "ContentB")
    return dealt.groupBy("ContentA", "ContentB").agg(F.sum("viewers").alias("SharedViewers"))


def co_viewing_pairs(
    engagements: DataFrame,
    min_shared: int = MIN_SHARED_VIEWERS,
    max_titles: int = MAX_TITLES_PER_VIEWER,
) -> DataFrame:
    """Title pairs (ContentA < ContentB) watched by at least ``min_shared`` viewers.

    Titles with fewer than ``min_shared`` viewers cannot reach the bar and are
    pruned before titles are paired; each remaining viewer contributes at most
    ``max_titles`` choose 2 pairs.
    ``Jaccard`` is shared viewers over the union of both titles' viewers.
    The distinct viewer-title pairs feed three branches, so they are
    materialised once in the checkpoint folder instead of being recomputed
    from the sessions by each branch.
    """
    watched = reliable_checkpoint(viewer_titles(engagements, max_titles))
    reach = watched.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers"))
    popular = reach.where(F.col("viewers") >= min_shared)
    shared = shared_viewers(watched, popular.select("content_id")).where(F.col("SharedViewers") >= min_shared)
    reach_a = popular.select(F.col("content_id").alias("ContentA"), F.col("viewers").alias("va"))
    reach_b = popular.select(F.col("content_id").alias("ContentB"), F.col("viewers").alias("vb"))
    return (
        shared.join(reach_a, "ContentA", "inner")
        .join(reach_b, "ContentB", "inner")
        .select(
            "ContentA",
            "ContentB",
            F.col("SharedViewers").cast("long").alias("SharedViewers"),
            (F.col("SharedViewers") / (F.col("va") + F.col("vb") - F.col("SharedViewers"))).alias(
                "Jaccard"
            ),
        )
    )


def _edge_state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of an edge list, to see whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "n").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex of an undirected edge list with the least vertex of its component.

    Alternates two steps until the edges no longer change. First every vertex
    links its greater neighbours to its least neighbour, then its smaller ones.
    Each round at least halves the length of paths in practice, so a chain of n
    vertices takes about log n rounds, and what remains is one star per
    component. Each round's edges are checkpointed to shared storage: lineage
    stays one round deep. Rows with a null end are ignored.
    """
    ends = edges.select(F.col(src).alias("v"), F.col(dst).alias("n")).dropna()
    ends = reliable_checkpoint(ends.distinct())
    current = ends.where("v != n").select(F.greatest("v", "n").alias("v"), F.least("v", "n").alias("n")).distinct()
    before = None
    while True:
        both = current.unionByName(current.select(F.col("n").alias("v"), F.col("v").alias("n")))
        least = both.groupBy("v").agg(F.least(F.min("n"), F.col("v")).alias("m"))
        large = both.where("n > v").join(least, "v").select(F.col("n").alias("v"), F.col("m").alias("n")).distinct()
        least = large.groupBy("v").agg(F.min("n").alias("m"))
        small = large.join(least, "v").where("n != m").select(F.col("n").alias("v"), F.col("m").alias("n"))
        current = reliable_checkpoint(small.unionByName(least.withColumnRenamed("m", "n")).distinct())
        after = _edge_state(current)
        if after == before:
            break
        before = after
    vertices = ends.select("v").union(ends.select("n")).distinct()
    return vertices.join(current, "v", "left").select("v", F.coalesce("n", "v").alias("label"))


def co_viewing_components(
    engagements: DataFrame,
    min_shared: int = MIN_SHARED_VIEWERS,
    max_titles: int = MAX_TITLES_PER_VIEWER,
) -> DataFrame:
    """Clusters of titles linked by co-viewing pairs: component and its size."""
    edges = co_viewing_pairs(engagements, min_shared, max_titles).select(
        F.col("ContentA").alias("src"), F.col("ContentB").alias("dst")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ComponentSize"))
    return labels.join(sizes, "label", "inner").select(
        F.col("v").alias("ContentID"),
        F.col("label").alias("Component"),
        F.col("ComponentSize").cast("long").alias("ComponentSize"),
    )


# Reference SQL (DuckDB): the pairs by a plain self-join of viewer-title pairs.
CO_VIEWING_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT user_id, content_id FROM engagements
  WHERE user_id IS NOT NULL AND content_id IS NOT NULL),
light AS (SELECT user_id FROM p GROUP BY 1 HAVING count(*) <= 500),
k AS (SELECT p.* FROM p JOIN light USING (user_id)),
r AS (SELECT content_id, count(*) AS v FROM k GROUP BY 1),
s AS (
  SELECT a.content_id AS ca, b.content_id AS cb, count(*) AS n
  FROM k a JOIN k b ON a.user_id = b.user_id AND a.content_id < b.content_id
  GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT s.ca AS ContentA, s.cb AS ContentB, CAST(s.n AS BIGINT) AS SharedViewers,
       CAST(s.n AS DOUBLE) / (ra.v + rb.v - s.n) AS Jaccard
FROM s JOIN r ra ON ra.content_id = s.ca JOIN r rb ON rb.content_id = s.cb
"""
