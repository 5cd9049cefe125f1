"""Placement of rows on storage shards by a tree of weighted hash draws.

A row descends from region to rack to shard. At each level every child draws a number from
the row's key and its own name, divided by its weight; the lowest draw wins, so children
receive rows in proportion to their weights. A changed weight moves rows only into or out of
the subtree that holds it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_ROWS = 50_000  # rows numbered together


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 5) -> list[Shard]:
    """Equal shards in racks of `per_rack` and regions of `racks` racks."""
    return [Shard(f"region {n // (racks * per_rack)}", f"rack {n // per_rack}", n) for n in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own: rows move into that shard only."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region of shard {number}", f"rack of shard {number}", number, weight)]


def _children(tree: list[Shard], parent, name, number=lambda shard: None) -> Column:
    """A map from each parent to its children with their weights; a child weighs as much as its shards."""
    weights: dict[str, dict[tuple[str, int | None], float]] = {}
    for shard in tree:
        if shard.weight > 0:
            own = weights.setdefault(parent(shard), {})
            own[name(shard), number(shard)] = own.get((name(shard), number(shard)), 0.0) + shard.weight
    entries = []
    for above, own in weights.items():
        entries += [F.lit(above), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight"), F.lit(k).cast("int").alias("number"))
                                            for (n, k), w in own.items()))]
    return F.create_map(*entries)


def _lowest_draw(key: Column, children: Column) -> Column:
    """The child with the lowest weighted draw."""
    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) * F.lit(2.0 ** -53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"), child["number"].alias("number"))

    return F.array_min(F.transform(children, draw))


def with_shard(df: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """Add the shard number (int) that `key` and the tree decide. Null keys share one shard.

    A shard of weight 0 gets no rows.
    """
    rack = lambda shard: f"{shard.region}/{shard.rack}"
    own = F.col(key)
    region = _lowest_draw(own, F.element_at(_children(tree, lambda s: "", lambda s: s.region), F.lit("")))["name"]
    place = _lowest_draw(own, F.element_at(_children(tree, lambda s: s.region, rack), region))["name"]
    shards = _children(tree, rack, lambda s: f"shard {s.number}", lambda s: s.number)
    return df.withColumn(name, _lowest_draw(own, F.element_at(shards, place))["number"])


def with_slot(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Add `slot`, each row's place in its shard: 0, 1, 2 and so on without gaps.

    `rows` is the table's size. Shards are numbered in groups of about SLOT_ROWS rows, so no
    task sorts a whole shard. Equal rows may swap places.
    """
    shards = max(1, df.select("shard").distinct().count())
    groups = max(1, -(-rows // (shards * SLOT_ROWS)))
    df = df.withColumn("_group", F.pmod(F.xxhash64(F.lit("slot"), key, "text_crc32"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy("shard", "_group").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key, "text_crc32", "size"))
    return (df.withColumn("_place", place).join(starts, ["shard", "_group"])
            .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long")).drop("_group", "_place", "_before"))


def shard_rows(docs: DataFrame, tree: list[Shard], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, size, text_crc32, shard, slot and, with one more shard, grown_shard.

    `size` is the text's UTF-8 length plus 16 bytes; a null text counts as empty.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), (F.octet_length(own) + 16).cast("long").alias("size"), F.crc32(own).alias("text_crc32"))
    placed = with_shard(with_shard(rows, key, tree), key, grown(tree), "grown_shard")
    return with_slot(placed, key, docs.count())
