"""Exact copies by deterministic block naming.

A text is cut into blocks of one size. Sorting the distinct blocks names them with integers, so two blocks share a name
if and only if they are equal. Then the names of adjacent blocks are named as pairs in the same way, again and again,
until one integer is left of each text: equal texts end with the same one, different texts never do.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderrisk.llm.token_files import new_folder
from orderrisk.session import ensure_checkpoint_dir

BLOCK_BYTES = 2048
WHITE_SPACE = " \t\n\x0b\x0c\r"


def block_mark(salt: int, block: F.Column) -> F.Column:
    """128 bits that stand for a block where rows travel without their text."""
    return F.struct(F.xxhash64(F.lit(2 * salt), block).alias("high"), F.xxhash64(F.lit(2 * salt + 1), block).alias("low"))


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES,
                 mark: Callable[[int, F.Column], F.Column] = block_mark) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal once their white space is deleted.

    Returns one row per row of ``docs``: (doc_id, keep_id, group_size, kept, text_sha256). Of a group the row with the
    most characters stays, among equals that with the smallest doc_id; ``keep_id`` names it. A null text counts as
    empty, and empty and blank texts are copies of each other. Rows without a doc_id stay only where no other row of
    their length has one; of repeated rows one stays. Other columns are ignored, and an empty table gives no rows.

    Only the distinct blocks are shuffled as text, once. Rows refer to them by marks, which are checked against the
    distinct blocks: should two different blocks ever share a mark, all are marked anew.
    """
    folder = new_folder(ensure_checkpoint_dir(docs.sparkSession), "exact-copies")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    packed = docs.select("doc_id", F.char_length(text).alias("n_chars"), F.translate(text, WHITE_SPACE, "").cast("binary").alias("packed"))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length("packed") - 1, F.lit(0)), F.lit(block_bytes))
    blocks = F.transform(starts, lambda start: F.substring("packed", start + 1, F.lit(block_bytes)))
    distinct = packed.select(F.explode(blocks).alias("block")).distinct().sortWithinPartitions("block")
    for salt in count():
        named = stored(distinct.select(mark(salt, F.col("block")).alias("mark"), F.monotonically_increasing_id().alias("name")), f"names-{salt}")
        if named.groupBy("mark").count().where("count > 1").isEmpty():
            break
    rows = stored(packed.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("packed", 256).alias("text_sha256"),
                                F.transform(blocks, lambda block: mark(salt, block)).alias("marks")), "rows")
    pieces = rows.select("row", F.size("marks").alias("blocks"), F.posexplode("marks").alias("place", "mark")).join(named, "mark")
    whole = _name_texts(pieces.select("row", "blocks", "place", "name"), stored)

    grouped = rows.drop("marks").join(whole, "row")
    # The smallest of these is the longest text, then the smallest doc_id, with missing ones last.
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = stored(grouped.groupBy("blocks", "name").agg(F.min(order).alias("first"), F.count("*").alias("group_size")), "groups")
    return grouped.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def _name_texts(pieces: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Name adjacent pairs of each row's ``pieces`` until one name is left: (row, blocks, name).

    Names of different steps may coincide; texts of one step have numbers of blocks that those of others lack.
    """
    done = []
    for step in count():
        pieces = stored(pieces, f"pieces-{step}")
        width = 1 << step  # blocks behind one name
        done.append(pieces.where(F.col("blocks") <= width).select("row", "blocks", "name"))
        longer = pieces.where(F.col("blocks") > width)
        if longer.isEmpty():
            return reduce(DataFrame.union, done)
        # A last name without a neighbour forms a pair with -1, which is no name.
        side = lambda odd: F.coalesce(F.max(F.when(F.col("place") % 2 == odd, F.col("name"))), F.lit(-1))
        pairs = stored(longer.groupBy("row", "blocks", F.floor(F.col("place") / 2).cast("int").alias("place"))
                       .agg(side(0).alias("left"), side(1).alias("right")), f"pairs-{step}")
        named = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
        pieces = pairs.join(named.withColumn("name", F.monotonically_increasing_id()), ["left", "right"]).select("row", "blocks", "place", "name")
