"""Mixing sources to target weights.

Every document gets a hash-random key.  Within a source the documents are
laid out in key order, prefix sums of their word counts say where each one
starts, and the source is cut exactly at its budget, after as many whole
epochs as the budget holds.

The prefix sums are distributed: the key space of a source is divided into
``SLICES`` equal ranges, the ranges are summed and ordered first, and only the
documents of one range are ever sorted together.  A source that holds a large
part of all rows is therefore spread over thousands of ranges.  Keys depend on
the whole document and the seed alone, so reruns choose the same documents, also
where ids repeat or are missing.

Defined results: NULL or blank texts have size 0; documents without a source
form one source, the last; copies of a row are separate documents; columns of
the input are kept under their names, whatever these are; an empty table gives
an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.ranking import with_positions

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3

_SOURCE = ["no_source", "source", "slice"]


def word_count(text: Column) -> Column:
    """Number of runs of non-blank characters; NULL counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources take ``weights`` in turn, in code-point order with NULL last, and
    share the total size in that proportion.  No target exceeds ``max_epochs``
    times its source; what is left over goes to the other sources by weight.
    All targets are ``min(weight * level, max_epochs * source_size)`` for one
    common level, which rises until the targets add up to the total.
    """
    ranked = with_positions(sizes, [F.col("no_source"), F.col("source")], position="place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn(
        "weight", F.get(turn, F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int"))
    )
    limit = (F.col("source_size") * max_epochs).cast("double")
    level, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(level) > limit
        total, held, free, n = ranked.agg(
            F.sum("source_size").cast("double"),
            F.sum(F.when(above, limit).otherwise(0.0)),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))),
            F.count_if(above),
        ).first()
        if not free or n == full:
            break
        level, full = (total - held) / free, n
    return ranked.withColumn("target", F.least(F.col("weight") * F.lit(level), limit)).drop(
        "place", "weight"
    )


def mix(
    docs: DataFrame,
    size: Column,
    key: Sequence[str] | None = None,
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decide how much of each document the mix takes.

    ``key`` names the columns that tell documents apart (all, if not given).
    Returns one row per document: ``row`` (its columns, or those to ``keep``, as a
    struct), ``size``, ``source_size``, ``target``, ``taken`` (words taken in
    all epochs), ``epochs`` (whole copies taken) and ``part`` (words taken of
    one further copy, which is the whole document or, for the one document of
    a source on which its budget ends, the beginning of it).
    """
    # Maps have no order and can't be hashed.
    told_apart = key or [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    random_key = F.xxhash64(F.lit(seed), *[F.col(f"`{k}`") for k in told_apart])
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
        F.col(source).isNull().cast("int").alias("no_source"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.pmod(F.shiftright(random_key, 20), F.lit(SLICES)).cast("int").alias("slice"),
        random_key.alias("random_key"),
        size.alias("size"),
    )
    # One row per non-empty range of each source, used three times below.
    slices = rows.groupBy(*_SOURCE).agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = slices.groupBy("no_source", "source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, weights, max_epochs)
    earlier = Window.partitionBy("no_source", "source").orderBy("slice")
    starts = slices.join(targets, ["no_source", "source"]).select(
        *_SOURCE,
        "source_size",
        "target",
        (F.sum("slice_size").over(earlier) - F.col("slice_size")).alias("slice_start"),
    )
    within = Window.partitionBy(*_SOURCE).orderBy("random_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(F.lit(1))
    start = F.col("slice_start") + F.sum("size").over(within) - F.col("size")
    return (
        rows.join(starts, _SOURCE)
        .withColumn("start", start)
        .withColumn("epochs", whole.cast("bigint"))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size") - F.col("start"))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", "rest")).cast("bigint"))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("part"))
        .select("row", "size", "source_size", "target", "taken", "epochs", "part")
    )


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Rows keep the columns of ``docs``.  Where a budget ends inside a document,
    that copy holds the words up to there, joined by single spaces.
    """
    planned = mix(docs, word_count(F.col(text)), **options)
    copies = F.col("epochs") + (F.col("part") > 0).cast("bigint")
    repeated = planned.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    cut = (F.col("copy") > F.col("epochs")) & (F.col("part") < F.col("size"))
    words = F.regexp_extract_all(F.col(f"row.{text}"), F.lit(f"({WORD})"), F.lit(1))
    shortened = F.array_join(F.slice(words, F.lit(1), F.greatest(F.col("part"), F.lit(1)).cast("int")), " ")
    columns = [
        (F.when(cut, shortened).otherwise(F.col(f"row.{text}")) if c == text else F.col(f"row.`{c}`")).alias(c)
        for c in docs.columns
    ]
    return repeated.select(*columns)
