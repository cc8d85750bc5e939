"""Chat transcripts for training, with cumulative snapshots collapsed.

Chat systems often log a conversation again after every turn. Each turn gets a
rolling hash of the conversation up to it. A conversation whose last hash is also
the hash of an earlier turn elsewhere is the beginning of a longer conversation,
and an anti-join drops it; of equal conversations the smallest conv_id stays. The
remaining ones are rendered with role markers.

Defined results: rows with a null conv_id or turn are ignored; repeated rows
count once; of different texts for the same turn all count, in text order;
null roles and texts are rendered as empty; where a role or text holds "<|", it is
written as "<\\|", so that no text can pass for a marker and open a turn of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.files import materialize

TURN_FORMAT = "<|%s|>\n%s\n<|end|>\n"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, snapshots): conversations that no longer one begins with.

    ``snapshots`` counts the logged conversations equal to the kept one, itself included.
    """
    rows = _turns(turns)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    # Each turn is hashed with its place, so combining by xor keeps the order of turns.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    hashed = [F.bit_xor(F.xxhash64(F.lit(seed), "place", "role", "text")).over(so_far).alias(name) for seed, name in ((1, "first"), (2, "second"))]
    prefixes = materialize(placed.select("conv_id", "place", *hashed), "turn-prefixes")
    sizes = prefixes.groupBy("conv_id").agg(F.max(F.struct("place", "first", "second")).alias("whole"))
    whole = sizes.select("conv_id", F.col("whole.place").alias("place"), "whole.first", "whole.second")
    key = ["place", "first", "second"]
    distinct = whole.groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots"))
    continued = (
        prefixes.join(distinct.select("conv_id", F.col("place").alias("last")), "conv_id").where("place < last").select(*key)
        .distinct()
    )
    return distinct.join(continued, key, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"), "snapshots")


def _turns(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.where("conv_id is not null and turn is not null").select("conv_id", "turn", *text).distinct()


def render_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, snapshots, text): one rendered transcript per maximal conversation."""
    lines = _turns(turns).join(maximal_conversations(turns), "conv_id")
    lines = lines.withColumns({c: F.replace(c, F.lit("<|"), F.lit("<\\|")) for c in ("role", "text")})
    rendered = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return lines.groupBy("conv_id", "n_turns", "snapshots").agg(
        F.array_join(F.transform(rendered, lambda t: F.format_string(TURN_FORMAT, t["role"], t["text"])), "").alias("text")
    )


def chat_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged conversation that is not the beginning of another, ready for training."""
    return render_conversations(spark.read.parquet(f"{tables}/conversations.parquet"))
