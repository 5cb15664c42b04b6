"""Lines that many documents share, removed everywhere but in one of them.

Licence notes, menus and quoted passages repeat across documents that are otherwise different.
Lines are hashed to 128 bits and range-partitioned by hash and document, so a line found in a third
of all documents still spreads over many tasks. Each task runs through its stretch in order of hash,
document and position, passes on the first occurrence of a line in each document, and counts them;
the counts of a line that spans several tasks are then added up. What comes back for each document
is a bitmap of the lines to drop, and only documents that lose lines are moved to be rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiwarehouse.llm.documents import WHITE_SPACE, whole_text
from epiwarehouse.llm.membership import possible_members
from epiwarehouse.operators import materialize

WORD_BITS = 64


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), ascii_uppercase, ascii_lowercase)


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hash(key: Column) -> tuple[Column, Column]:
    """Both halves of a line's 128-bit hash. The second starts from another seed, which the number
    before the key stands for, so lines that share one half differ in the other."""
    return F.xxhash64(key), F.xxhash64(F.lit(1), key)


def shared_line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    hash_line: Callable[[Column], tuple[Column, Column]] = line_hash,
) -> DataFrame:
    """Which lines each document loses: ``doc_id``, ``text_hash`` and ``dropped``.

    A line is dropped when its key has at least ``min_chars`` characters, occurs in at least
    ``min_docs`` documents, and the document is not the one with the largest id among them.
    ``dropped`` maps the number of a 64-line stretch to a bitmap of its dropped lines; stretches
    that lose nothing, and documents that lose nothing, are absent.
    """
    text = whole_text(text_col)
    keys = F.transform(text_lines(text), line_key)
    lines = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(keys).alias("place", "key"),
    ).where(F.length("key") >= min_chars)
    first, second = hash_line(F.col("key"))
    lines = materialize(
        lines.select("doc_id", "text_hash", "place", first.alias("h1"), second.alias("h2")),
        "line-hashes",
    )
    ordered = lines.select("h1", "h2", "doc_id", "place").repartitionByRange("h1", "h2", "doc_id")
    # The window needs no other partitioning than this one, only its rows in order.
    occurrence = F.row_number().over(Window.partitionBy("h1", "h2", "doc_id").orderBy("place"))
    shared = (
        ordered.withColumn("occurrence", occurrence)
        .where("occurrence = 1")
        .groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
    )
    return (
        lines.join(shared, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .withColumn("bit", F.expr(f"shiftleft(1L, place % {WORD_BITS})"))
        .groupBy("doc_id", "text_hash", F.floor(F.col("place") / WORD_BITS).alias("stretch"))
        .agg(F.bit_or("bit").alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.map_from_entries(F.collect_list(F.struct("stretch", "bits"))).alias("dropped"))
    )


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """One row per document: ``doc_id``, the remaining ``text``, ``n_lines`` and ``n_dropped``.

    A missing or empty text is one empty line. Rows with the same id are one document: a line they
    share counts once, and none of them loses it to another. An empty table gives an empty result.
    """
    bitmaps = materialize(
        shared_line_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(
            F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped"
        ),
        "line-bitmaps",
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    losing = bitmaps.select(F.xxhash64("_id", "_hash").alias("member"))
    own = F.xxhash64("doc_id", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    marked = possible_members(texts, own, losing).join(bitmaps, same, "left").select(
        "doc_id", "text", "dropped"
    )
    whole = possible_members(texts, own, losing, members_only=False)
    marked = marked.unionByName(whole.withColumn("dropped", F.lit(None).cast("map<bigint,bigint>")))
    lines = text_lines(F.col("text"))

    def stays(_: Column, place: Column) -> Column:
        bits = F.col("dropped")[F.floor(place / WORD_BITS)]
        return F.getbit(F.coalesce(bits, F.lit(0).cast("long")), place % WORD_BITS) == 0

    n_dropped = F.aggregate(
        F.map_values("dropped"), F.lit(0).cast("long"), lambda a, bits: a + F.bit_count(bits)
    )
    return marked.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.array_join(F.filter(lines, stays), "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0).cast("long")).alias("n_dropped"),
    )
