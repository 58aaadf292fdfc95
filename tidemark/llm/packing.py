"""Pack documents into sequences of fixed length, best fit first.

Documents and the gaps left in open sequences are laid out by size, largest
first.  A sweep down this order gives each document the smallest gap that is
still free and large enough.  All documents are matched at once: gaps count up
and documents count down, and a document's gap is the last one before it at
the same level, so two documents never claim the same gap.  Then the gaps
shrink, and what found no gap takes part in the next sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import WORD_VOCABULARY, encode_texts, read_vocabulary
from tidemark.sources.storage import fresh_path
from tidemark.sources.tables import read_table

LENGTH = 4096
END_ID = 1


def sweep(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Match pieces (``id``, ``size``) with slots (``sequence``, ``slot``, ``size``, ``gap``).

    Returns the rows of both; a piece has its ``sequence`` and ``slot`` if it
    was matched, and a slot the length ``used`` in it.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    items = slots.select(F.lit(0).alias("kind"), "size", F.lit(None).cast("long").alias("id"), "sequence", "slot", "gap").unionByName(
        pieces.select(F.lit(1).alias("kind"), "size", "id"), allowMissingColumns=True
    )
    items = items.withColumn("salt", F.pmod(F.hash("id", "sequence", "slot"), F.lit(salts)))
    # Levels before each size and kind: two rows for each length at most.
    counts = items.groupBy("size", "kind", "salt").agg(F.count("*").alias("n"))
    signed = F.when(F.col("kind") == 0, F.col("n")).otherwise(-F.col("n"))
    before = Window.orderBy(F.desc("size"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    levels = counts.groupBy("size", "kind").agg(F.sum("n").alias("n")).select(
        "size", "kind", F.coalesce(F.sum(signed).over(before), F.lit(0)).alias("level")
    )
    earlier = Window.partitionBy("size", "kind").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(levels, ["size", "kind"]).drop("n")
    place = F.row_number().over(Window.partitionBy("size", "kind", "salt").orderBy("id", "sequence", "slot"))
    ranked = items.join(starts, ["size", "kind", "salt"]).withColumn("rank", F.col("start") + place)
    ranked = ranked.withColumn("level", F.when(F.col("kind") == 0, F.col("level") + F.col("rank")).otherwise(F.col("level") - F.col("rank") + 1))
    order = Window.partitionBy("level").orderBy(F.desc("size"), "kind", "rank")
    free = (F.col("kind") == 1) & (F.lag("kind").over(order) == 0)
    return ranked.select(
        "kind",
        "id",
        "size",
        "gap",
        F.when(free, F.lag("sequence").over(order)).otherwise(F.col("sequence")).alias("sequence"),
        F.when(free, F.lag("slot").over(order)).otherwise(F.col("slot")).alias("slot"),
        F.when((F.col("kind") == 0) & (F.lead("kind").over(order) == 1), F.lead("size").over(order)).otherwise(0).alias("used"),
    )


def best_fit(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Place pieces (unique ``id``, ``size`` from 1 to ``length``) in sequences.

    Returns ``id``, ``sequence_id`` and ``offset``.  Each sweep's result is
    kept in the checkpoint folder.  As many sequences are open at first as the
    pieces fill at least; more are opened when what is left needs them.  While
    a gap has room for several of the largest pieces left, it takes that many
    in one sweep.
    """
    spark = pieces.sparkSession
    totals = [F.count("*"), F.sum("size"), F.max("size"), F.min("size"), F.sum((F.col("size") > length // 2).cast("long"))]
    left, filled, largest, smallest, halves = pieces.agg(*totals).first()
    placed, opened = [], 0
    gaps = spark.createDataFrame([], "sequence long, gap int")
    new = max(-(-(filled or 0) // length), halves or 0)
    while left:
        fresh = spark.range(opened, opened + new).select(F.col("id").alias("sequence"), F.lit(length).alias("gap"))
        opened += new
        room = F.greatest(F.expr(f"gap div {largest}"), F.lit(1)).cast("int")
        slots = (
            gaps.union(fresh)
            .where(F.col("gap") >= smallest)
            .withColumn("room", room)
            .withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("room") - 1)))
            .withColumn("size", F.expr("cast(gap div room as int)"))
        )
        done = sweep(pieces, slots).checkpoint()
        placed.append(done.where("kind = 1 and sequence is not null").select("id", "size", "sequence", "slot", F.lit(len(placed)).alias("sweep")))
        pieces = done.where("kind = 1 and sequence is null").select("id", "size")
        gaps = done.where("kind = 0").groupBy("sequence").agg((F.first("gap") - F.sum("used")).cast("int").alias("gap"))
        before = left
        left, filled, largest, smallest, _ = pieces.agg(*totals).first()
        if left:
            free = gaps.where(F.col("gap") >= smallest).agg(F.sum("gap")).first()[0] or 0
            needed = filled if left == before else filled - free
            new = max(0, -(-needed // length))
    if not placed:
        return pieces.select("id", F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset"))
    everything = placed[0]
    for more in placed[1:]:
        everything = everything.union(more)
    before = Window.partitionBy("sequence").orderBy("sweep", "slot").rowsBetween(Window.unboundedPreceding, -1)
    return everything.select("id", F.col("sequence").alias("sequence_id"), F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))


def pack_documents(df: DataFrame, spec: str, text: str = "text", length: int = LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Encode texts, cut those longer than a sequence, and place all pieces.

    Returns a row for each piece: the other columns of the document, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``, and with
    ``with_ids`` the piece's ``token_ids``.  Each document ends with
    ``end_id``; a null or empty text is a piece of this id alone.  Repeated
    rows are placed each, and an empty table gives no pieces.  Columns named
    like the new ones are replaced.
    """
    new = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset", "token_ids", "piece_id"]
    ended = encode_texts(df.drop(*[c for c in new if c != text]), spec, text).withColumn(
        "token_ids", F.concat("token_ids", F.lit(bytearray(end_id.to_bytes(4, "little"))))
    )
    ids = F.length("token_ids") / 4
    cut = ended.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((ids - 1) / length).cast("int"))))
    cut = cut.withColumn("token_ids", F.expr(f"substring(token_ids, piece * {4 * length} + 1, {4 * length})"))
    cut = cut.withColumns(
        {
            "start": F.col("piece").cast("long") * length,
            "length": (F.length("token_ids") / 4).cast("long"),
            "ids_crc32": F.crc32("token_ids"),
            "piece_id": F.monotonically_increasing_id(),
        }
    ).drop(text, *([] if with_ids else ["token_ids"]))
    # The pieces are stored so that their ids stay the same in every sweep.
    folder = fresh_path(df.sparkSession, "pieces")
    cut.write.parquet(folder)
    pieces = df.sparkSession.read.parquet(folder)
    places = best_fit(pieces.select(F.col("piece_id").alias("id"), F.col("length").cast("int").alias("size")), length)
    return pieces.join(places, pieces["piece_id"] == places["id"]).drop("piece_id", "id")


def packing_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return pack_documents(documents, read_vocabulary(WORD_VOCABULARY, folder)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
