"""Connected components of a link table, by rounds of joins over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import new_folder, written


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has two long columns, in any order and with repeats; links of a
    node with itself and links with a null end are ignored. Returns ``node``
    and ``component``, with a row for each linked node that is not itself the
    smallest of its component. No links give no rows.

    Each round points a node at its smallest neighbour, links the other
    neighbours to that one, and then skips one step up the tree, so paths
    shorten by half. Both sides of the joins are stored tables, which lets
    adaptive execution split a node that a large part of all links share.
    """
    spark = links.sparkSession
    folder = new_folder(spark, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns[:2])
    pairs = links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    pairs = written(pairs, f"{folder}/pairs-0")
    state, turn = None, 0
    while (now := pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()) != state and now[0]:
        state, turn = now, turn + 1
        up = written(pairs.groupBy("hi").agg(F.min("lo").alias("up")), f"{folder}/up-{turn}")
        aside = pairs.join(up, "hi").where("lo != up").select(F.col("lo").alias("hi"), F.col("up").alias("lo"))
        merged = aside.union(up).distinct()
        above = up.select(F.col("hi").alias("lo"), F.col("up").alias("top"))
        merged = merged.join(above, "lo", "left").select("hi", F.coalesce("top", "lo").alias("lo")).distinct()
        pairs = written(merged, f"{folder}/pairs-{turn}")
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
