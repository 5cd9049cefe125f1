"""Removal of passages that repeat across a corpus, line by line.

A passage is a run of whole lines of at least `PASSAGE` characters that stands in an earlier text
too (by doc_id), or earlier in the same one. Texts are cut into overlapping chunks of lines for
this: one begins at every line and one ends there, each as short as a passage may be. Where a chunk
begins and ends depends on its own lines alone, so a passage falls into the same chunks
wherever it stands, and the chunks that repeat cover it from its first line to its last.

A chunk is known by one hash over its line hashes. Chunks whose hash repeats are then compared by
their bytes. Blank lines count neither for chunks nor for length and go with the passage around
them, or between two of them. Everything here is made of DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brigade.llm.words import small
from brigade.runtime import materialize

PASSAGE = 150  # characters from which a repeated run of lines counts as a passage


def _once(value: Column, use) -> Column:
    """`use(value)` with `value` worked out once per row, however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _solid(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def chunks(text: Column, passage: int = PASSAGE) -> Column:
    """The text's chunks: hash, and the numbers of the first and the last line (start, stop), from 0.

    head and next count without blank lines: the first line's number, and that of the line after the chunk.
    """
    most = passage // 2 + 1  # lines that always suffice, with the breaks between them

    def needed(lines: Column) -> Column:
        """How many of `lines`, from the first, make up a passage; null if all of them do not."""
        def more(so_far: Column, line: Column) -> Column:
            longer = F.struct((so_far["n"] + 1).alias("n"), (so_far["chars"] + 1 + line["chars"]).alias("chars"))
            return F.when(so_far["chars"] >= passage, so_far).otherwise(longer)

        start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("chars"))
        return F.aggregate(lines, start, more, lambda end: F.when(end["chars"] >= passage, end["n"]))

    def of(lines: Column) -> Column:
        def chunk(first: Column, n: Column) -> Column:
            own = F.slice(lines, first + 1, n)
            return F.when(n.isNotNull(), F.struct(F.xxhash64(own["hash"]).alias("hash"), own[0]["at"].alias("start"),
                                                  F.element_at(own, -1)["at"].alias("stop"), first.alias("head"), (first + n).alias("next")))

        def begins(line: Column, n: Column) -> Column:
            long = line["chars"] >= passage
            return _once(F.when(long, 1).otherwise(needed(F.slice(lines, n + 1, most))), lambda count: chunk(n, count))

        def ends(line: Column, n: Column) -> Column:
            before = F.least(n + 1, F.lit(most))
            count = needed(F.reverse(F.slice(lines, n + 2 - before, before)))
            return F.when(line["chars"] < passage, _once(count, lambda count: chunk(n + 1 - count, count)))

        found = F.concat(F.transform(lines, begins), F.transform(lines, ends))
        return F.array_distinct(F.filter(found, lambda one: one.isNotNull()))

    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.when(
        _solid(line), F.struct(at.alias("at"), F.length(line).alias("chars"), F.xxhash64(line).alias("hash"))))
    return _once(F.filter(lines, lambda line: line.isNotNull()), of)


def repeated_runs(rows: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """row and runs, the first and last lines of what repeats in it, in order, for rows with repeats.

    `rows` has row, a number of its own, doc_id and text.
    """
    found = rows.select("row", "doc_id", "text", F.explode(chunks(F.col("text"), passage)).alias("chunk"))
    again = materialize(found.groupBy("chunk.hash").agg(F.count("*").alias("times")).where("times > 1").select("hash"))
    own_lines = F.slice(F.split("text", "\n", -1), F.col("chunk.start") + 1, F.col("chunk.stop") - F.col("chunk.start") + 1)
    # no text travels to this join unless it repeats, and the hash of a frequent passage is spread by the broadcast or as a skewed join
    repeated = materialize(found.select("row", "doc_id", "chunk.*", F.array_join(F.filter(own_lines, _solid), "\n").alias("bytes"))
                           .join(small(again), "hash"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row", "start", "stop")
    first = repeated.groupBy("hash", "bytes").agg(F.min(place).alias("first")).select(
        "hash", F.col("first.row").alias("row"), F.col("first.stop").alias("first_stop"))
    # what overlaps the first copy in its own text is no copy
    later = repeated.drop("bytes", "doc_id").join(first, ["row", "hash"], "left").where("first_stop is null or start > first_stop")

    order = Window.partitionBy("row").orderBy("start", "stop")
    reached = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = (later.withColumn("new", F.coalesce(F.col("head") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("row", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("runs"))


def _without(lines: Column, runs: Column) -> Column:
    """The lines outside `runs`: those before each run, and those after the last."""
    before = F.transform(runs, lambda run, n: _once(F.coalesce(F.get(runs, n - 1)["stop"] + 1, F.lit(0)),
                                                    lambda begin: F.slice(lines, begin + 1, run["start"] - begin)))
    rest = F.element_at(runs, -1)["stop"] + 1
    return F.concat(F.flatten(before), F.slice(lines, rest + 1, F.size(lines) - rest))


def remove_repeated_passages(docs: DataFrame, passage: int = PASSAGE, name: str = "removed") -> DataFrame:
    """`docs` with repeated passages cut out of `text`, and column `name` (int), the number of lines cut, blank ones aside.

    A text without repeated passages stays byte for byte; a null text stays null. A text made
    up of repeats becomes empty or blank. Repeated rows count as repeats of the first one, null ids as the highest. Other
    columns are kept; an older one of that name goes.
    """
    columns = [c for c in docs.columns if c != name]
    # stored once, so that every row keeps its number
    rows = materialize(docs.select(F.struct(*columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    runs = repeated_runs(rows.select("row", "doc.doc_id", "doc.text"), passage)
    solid = lambda lines: F.size(F.filter(lines, _solid))
    cut = _once(F.split("doc.text", "\n", -1), lambda lines: _once(_without(lines, F.col("runs")), lambda rest: F.struct(
        F.array_join(rest, "\n").alias("text"), (solid(lines) - solid(rest)).alias("removed"))))
    whole = F.struct(F.col("doc.text").alias("text"), F.lit(0).alias("removed"))
    return rows.join(runs, "row", "left").withColumn("cut", F.when(F.col("runs").isNull(), whole).otherwise(cut)).select(
        *((F.col("cut.text") if c == "text" else F.col("doc")[c]).alias(c) for c in columns), F.col("cut.removed").alias(name))
