"""Reproducible sampling and dense id assignment.

Every random draw comes from an MD5 of the seed and the row's own values
(or the draw number), so results do not depend on partitioning, file
layout or row order, and a lost task recomputes the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# 2^52: uniform draws use 13 hex digits (52 bits) of an MD5.
_SPAN = float(2 ** 52)


def row_text(df: DataFrame) -> Column:
    """A canonical text of all of a row's values."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def row_digest(df: DataFrame) -> Column:
    """Two 64-bit hashes of all of a row's values. Nulls count by their column; nested values count by their JSON text."""
    formats = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    values = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        values += [value.isNull(), F.to_json(value, formats) if nested else value]
    return F.struct(*[F.xxhash64(F.lit(k), *values).alias(f"h{k}") for k in (1, 2)])


def uniform(seed, *parts: Column) -> Column:
    """A draw in (0, 1) from the MD5 of the seed and the given values.

    ``seed`` is an integer or a column of seeds.
    """
    seed_text = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws("|", seed_text, *[p.cast("string") for p in parts])
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_SPAN)


# Quantile levels probed in one pass: 1, 1/2, 1/4, ... down to 2^-40.
_LEVELS = [2.0 ** -k for k in range(41)]

# Copies of one row that a task lists at a time.
_COPIES = 100_000


def numbered_copies(df: DataFrame) -> DataFrame:
    """Add ``_copy``: 1, 2, ... for the equal rows of each kind.

    Equal rows are counted before they are shuffled and listed again
    afterwards. Rows with very many copies are listed in blocks, which spread
    over the tasks.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    last = F.col("_copies")
    few = counts.where(last <= _COPIES).select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), last)).alias("_copy"))
    blocks = (counts.where(last > _COPIES)
                    .withColumn("_from", F.explode(F.sequence(F.lit(1).cast("long"), last, F.lit(_COPIES).cast("long"))))
                    .repartition("_from", *cols))
    many = blocks.select(*cols, F.explode(F.sequence("_from", F.least(last, F.col("_from") + _COPIES - 1))).alias("_copy"))
    return few.unionByName(many)


def scored_rows(df: DataFrame, weight: Column, seed) -> DataFrame:
    """Eligible rows with their sampling key ``_score``: -ln(u) / w, one draw u for each copy of a row."""
    eligible = df.where(weight.cast("double") > 0)
    return (numbered_copies(eligible)
            .withColumn("_text", F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
            .withColumn("_score", -F.log(uniform(seed, F.col("_text"), F.col("_copy"))) / weight.cast("double")))


def _top_by_score(scored: DataFrame, n: int, accuracy: int = 10000) -> DataFrame:
    """The n rows with the smallest ``_score`` (ties by row text and copy), exactly.

    One aggregate pass counts the rows and sketches score quantiles at halving
    levels. The smallest level that surely keeps n rows gives a threshold, and
    only rows under it are ranked, across tasks. If the threshold keeps too few
    rows, all are ranked, so the result is exact either way.
    """
    order = [F.col("_score"), F.col("_text"), F.col("_copy")]
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.percentile_approx("_score", _LEVELS, accuracy).alias("q")).first()
    eligible, quantiles = stats["n"], stats["q"]
    if n >= eligible:
        return scored
    needed = 1.5 * n / eligible + 2.0 / accuracy + 10.0 / eligible
    usable = [q for level, q in zip(_LEVELS, quantiles or []) if level >= needed and level < 1.0]
    if usable:
        ranked = dense_numbers(scored.where(F.col("_score") <= F.lit(usable[-1])), order)
        if ranked.count() >= n:
            return ranked.where(F.col("_n") <= n)
    return dense_numbers(scored, order).where(F.col("_n") <= n)


def sample_weighted(df: DataFrame, n: int, weight: Column, seed: int) -> DataFrame:
    """Exactly min(n, eligible rows) rows without replacement, by weight.

    Successive sampling by weight (Efraimidis and Spirakis, 2006): each
    row gets the key -ln(u) / w and the n smallest keys win. Rows with a
    null or non-positive weight are never drawn. Equal rows are drawn
    independently of each other.

    Only a digest and the weight of each row are shuffled and ranked. The
    drawn rows are then fetched by their digests.
    """
    digest = row_digest(df)
    drawn = _top_by_score(scored_rows(df.select(digest.alias("_row"), weight.cast("double").alias("_weight")), F.col("_weight"), seed), n)
    times = drawn.groupBy("_row").agg(F.count(F.lit(1)).alias("_times"))
    found = (df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_values"), digest.alias("_row")).join(times, "_row")
               .groupBy("_row").agg(F.first("_values").alias("_values"), F.first("_times").alias("_times")))
    return found.select("_values", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).select("_values.*")


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """A uniform sample of exactly min(n, rows) rows without replacement."""
    return sample_weighted(df, n, F.lit(1.0), seed)


def dense_numbers(df: DataFrame, order: list[Column], weight: str | None = None) -> DataFrame:
    """Add ``_n``, the 1-based position of each row in ``order``, densely.

    With ``weight`` also add ``_start``, the sum of that column over all
    earlier rows. A range repartition sorts rows across tasks; each range
    partition is numbered by a window over that partition alone, and the
    counts (and weight sums) of all earlier partitions are added. Only one
    row per partition is combined across partitions, so no window spans the
    whole table. There are ``spark.sql.shuffle.partitions`` ranges at most;
    adaptive execution merges small ones. The laid-out rows are checkpointed so the partition totals
    and the local numbers come from the same materialisation.
    """
    # Rows equal in ``order`` are interchangeable; their input position breaks
    # the tie so a large group of copies spreads over several range partitions.
    order = [*order, F.col("_pos")]
    laid = (df.withColumn("_pos", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id()))
    laid = laid.checkpoint(eager=True)
    w = F.col(weight) if weight else F.lit(0)
    totals = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.sum(w).alias("_tw"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a small table whose size is the partition count.
    offsets = totals.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_n"),
                            F.coalesce(F.sum("_tw").over(before), F.lit(0)).alias("_off_w"))
    local = Window.partitionBy("_pid").orderBy(*order)
    numbered = (laid.withColumn("_ln", F.row_number().over(local))
                    .withColumn("_lw", F.coalesce(F.sum(w).over(local.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0))))
    out = (numbered.join(F.broadcast(offsets), "_pid")
                   .withColumn("_n", (F.col("_off_n") + F.col("_ln")).cast("long")))
    if weight:
        out = out.withColumn("_start", (F.col("_off_w") + F.col("_lw")).cast("long"))
    return out.drop("_pid", "_off_n", "_off_w", "_ln", "_lw", "_pos")


def resample_weighted(df: DataFrame, n: int, weight: Column, seed: int) -> DataFrame:
    """n independent draws with replacement, row r with probability w_r / sum(w).

    Each row with integer weight w >= 1 owns w consecutive slots, numbered
    in a canonical row order; draw d takes slot floor(u_d * W), found by an
    equi-join of the n draws to the slots.
    """
    cols = df.columns
    weighted = (df.withColumn("_w", weight.cast("long")).where(F.col("_w") >= 1)
                  .withColumn("_text", row_text(df)))
    starts = dense_numbers(weighted, [F.col("_text")], weight="_w")
    total = starts.agg(F.sum("_w")).first()[0] or 0
    if total == 0:
        raise ValueError("no row has a positive weight")
    slots = (starts.withColumn("_j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_w") - 1)))
                   .withColumn("_slot", F.col("_start") + F.col("_j")))
    draws = df.sparkSession.range(1, n + 1).withColumnRenamed("id", "draw")
    draws = draws.withColumn("_slot", F.floor(uniform(seed, F.col("draw")) * F.lit(float(total))).cast("long"))
    return draws.join(slots, "_slot").select("draw", *cols)


def append_with_ids(existing: DataFrame, new: DataFrame, id_col: str, order: list[Column]) -> DataFrame:
    """Number new rows after the existing maximum id and append them.

    New ids are max(existing id, or 0) + the row's 1-based position in
    ``order``; they are dense, unique and above every existing id.
    """
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_numbers(new, order)
    with_ids = numbered.withColumn(id_col, (F.lit(top) + F.col("_n")).cast("long")).drop("_n")
    return existing.unionByName(with_ids.select(*existing.columns))
