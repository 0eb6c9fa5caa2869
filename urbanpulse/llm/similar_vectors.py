"""Groups of vectors with the same label whose cosine reaches a threshold, exactly.

Equal vectors are one class from the start.  The classes of a label are dealt
into cells, each by its nearest pivot, and a vector also visits the cells that a
link could reach over their border, so that every link lies in one cell.  Cells
are compared block by block: two cover trees are walked at once, which leaves
out what is too far apart and counts what is close throughout.  Only the number
of links and the smallest reachable id of each vector leave a task, never pairs.

How many cells a vector visits depends on the data: few where vectors of a label
lie in clusters, nearly all where they point everywhere, and then the work grows
with the square of a label's distinct vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.components import connected_components
from urbanpulse.llm.cover_tree import SLACK, CoverTree, Groups, Links
from urbanpulse.llm.neighbours import matrix
from urbanpulse.llm.texts import read_table

SIMILARITY = 0.93
# Components in all vectors of a block: 16,384 vectors of 64 components, fewer of longer ones.
BLOCK_NUMBERS = 1 << 20
# Pivots of all labels, about; what they leave too large is dealt into blocks.
MOST_PIVOTS = 2000
KEY = ["label", "size", "key", "check"]


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def vector_classes(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows with a key of their vector, and one row for each distinct vector of a label.

    The key of a row that takes no part has no label, so it meets no class.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("label").cast("string")).alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    # Adding 0 makes -0 the same as 0.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    other = F.coalesce(F.xxhash64("vector"), F.lit(0))
    rows = rows.select("vec_id", "label", F.size("vector").alias("size"), F.when(F.col("label").isNull(), F.xxhash64("vec_id")).otherwise(other).alias("key"), F.xxhash64(F.lit("check"), "vector").alias("check"), "vector")
    classes = rows.where("label is not null").groupBy(*KEY).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    return rows.drop("vector"), classes


def cells(label: str, vector: str, pivots: dict[tuple[str, int], np.ndarray], reach: float):
    """Column with the number of a vector's own cell, then of those later cells that hold vectors it could be linked with."""
    apart = {name: np.sqrt(np.maximum(2 - 2 * own @ own.T, 1e-30)) for name, own in pivots.items()}

    def place(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        names = list(zip(labels.to_pylist(), map(len, vectors), strict=True))
        out = [[0]] * len(names)
        for name in set(names) & pivots.keys():
            rows = [k for k, own in enumerate(names) if own == name]
            for start in range(0, len(rows), 512):
                some = rows[start : start + 512]
                cosines = unit(matrix(vectors.take(pa.array(some)))) @ pivots[name].T
                own = cosines.argmax(axis=1)
                # Distance to the border between the own cell and each other one.
                border = (cosines.max(axis=1, keepdims=True) - cosines) / apart[name][own]
                visited = (border <= reach + SLACK) & (np.arange(len(pivots[name])) > own[:, None])
                for k, home, row in zip(some, own.tolist(), visited, strict=True):
                    out[k] = [home, *np.flatnonzero(row).tolist()]
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(place, "array<int>").asNondeterministic()(F.col(label), F.col(vector))


def links_of_blocks(rows: pa.Table, similarity: float) -> pa.Table:
    """Links within one block, or between two, as (id, key, links, low_id, low_key) of the vectors that have any."""
    rows = rows.sort_by([("id", "ascending"), ("key", "ascending")])
    parts, weights = rows["part"].to_numpy(), rows["copies"].to_numpy()
    vectors, groups = unit(matrix(rows["vector"])), Groups(len(rows))
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    counts = np.zeros(len(rows), np.int64)
    sides = [np.flatnonzero(parts == part) for part in ([low] if low == high else [low, high])]
    if all(map(len, sides)):
        trees = [CoverTree(vectors[side], weights[side], np.sqrt(2 - 2 * similarity)) for side in sides]
        for side, found in zip(sides, Links(trees[0], trees[-1], similarity, groups, (sides[0], sides[-1])).counts(), strict=True):
            counts[side] = found
    some = pa.array(np.flatnonzero(counts))
    lowest = rows.take(pa.array(groups.root)).take(some)
    return pa.table([rows["id"].take(some), rows["key"].take(some), pa.array(counts).take(some), lowest["id"], lowest["key"]], ["id", "key", "links", "low_id", "low_key"])


def similar_groups(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label).

    Rows of one label are linked when the cosine of their vectors is at least
    ``similarity`` (above 0), in double precision; ``component_id`` is the
    smallest id that links reach.  A row whose id, label or vector is null, or
    whose vector is zero, empty or holds null or non-finite components, is
    linked with nothing, and so are vectors of different lengths.  Rows that
    repeat an id count as vectors of their own.
    """
    checkpoint_root(vectors.sparkSession)
    rows, classes = vector_classes(vectors)
    classes = classes.checkpoint()
    sizes = classes.groupBy("size").count().collect()
    # One vector in a block's worth is a pivot.
    numbers = sum(row["size"] * row["count"] for row in sizes)
    share = min(1 / BLOCK_NUMBERS, MOST_PIVOTS / max(numbers, 1))
    chosen = classes.where((F.pmod(F.xxhash64("check"), F.lit(1 << 40)) / float(1 << 40)) < F.col("size") * share).select("label", "size", "vector").toPandas()
    pivots = {name: unit(np.stack(own["vector"])) for name, own in chosen.groupby(["label", "size"])}

    placed = classes.select("label", "size", "id", "key", "copies", "vector", F.posexplode(cells("label", "vector", pivots, float(np.sqrt(2 - 2 * similarity)))).alias("at", "cell"))
    placed = placed.withColumn("guest", F.col("at") > 0).drop("at").checkpoint()
    # Blocks of a cell's own vectors come first, then those of its guests, which are not compared with each other.
    parts = lambda guest: F.ceil(F.count_if(F.col("guest") == guest) * F.col("size") / BLOCK_NUMBERS)
    blocks = placed.groupBy("label", "size", "cell").agg(parts(False).alias("own"), parts(True).alias("guests"))
    dealt = placed.join(blocks.where("own > 0"), ["label", "size", "cell"])
    part = F.when(F.col("guest"), F.col("own") + F.pmod(F.xxhash64("key"), "guests")).otherwise(F.pmod(F.xxhash64("key"), "own"))
    dealt = dealt.withColumn("part", part)
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("guest"), F.col("own")).otherwise(F.col("own") + F.col("guests")) - 1)
    meets = F.transform(others, lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    met = dealt.select("label", "size", "cell", "part", "id", "key", "copies", "vector", F.inline(meets))
    found = met.groupBy("label", "size", "cell", "low", "high").applyInArrow(lambda table: links_of_blocks(table, similarity), "id long, key long, links long, low_id long, low_key long").checkpoint()

    node = lambda a, b: F.struct(F.col(a).alias("id"), F.col(b).alias("key"))
    components = connected_components(found.select(node("id", "key").alias("a"), node("low_id", "low_key").alias("b"))).select("id.id", "id.key", F.col("component.id").alias("component_id"))
    links = found.groupBy("id", "key").agg(F.sum("links").alias("links"))
    named = classes.select(*KEY, "id", "copies").join(links, ["id", "key"], "left").join(components, ["id", "key"], "left")
    named = named.select(*KEY, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(named, KEY, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every embedding among those of its label, and whether it is the one to keep."""
    groups = similar_groups(read_table(spark, source_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
