"""Mixing a corpus to target weights by iterative proportional fitting (raking).

Documents fall into cells of equal source, language and topic.  The cells'
token weights are scaled to each target in turn, again and again, until all
of them hold.  A document is then sampled with its cell's ratio of target to
present tokens.  A budget says how much of the corpus to keep: cells too small
for their target are kept whole, and the others make up for what these lack.
All of it is DataFrame code: a cell is a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import run_dir, table_path

#: Sweeps over all targets between two looks at the error, and looks at most.
SWEEPS, LOOKS = 4, 8
TOLERANCE = 1e-3


def text_form(text: Column) -> Column:
    """A coarse topic for texts without one: what kind of text it is."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(text.contains(" | "), "table").when(text.rlike(r"[#*$%&]{3}"), "markup")
            .when(text.contains("!!"), "shouting").when(text.rlike("(?i)rights reserved|licen[cs]e"), "legal")
            .otherwise("prose"))


def fill(rows: DataFrame, wants: list[str], room: Column, total: float) -> list[float]:
    """For each column of ``wants``, the factor at which its values, each cut to its ``room``, add up to ``total``.

    Without enough room, the factor fills all of it.
    """
    factors = [0.0] * len(wants)
    while True:
        sums = []
        for want, factor in zip(wants, factors):
            full = F.col(want) * F.lit(factor) >= room
            sums += [F.sum(F.when(full & (F.col(want) > 0), room).otherwise(0.0)),
                     F.sum(F.when(full, 0.0).otherwise(F.col(want)))]
        found = [x or 0.0 for x in rows.agg(*(s.alias(f"s{k}") for k, s in enumerate(sums))).first()]
        # Each step can only fill more rows, so the factors grow until no further row is full.
        better = [max(factor, (total - used) / left) if left > 0 else factor
                  for factor, used, left in zip(factors, found[::2], found[1::2])]
        if all(new <= old * (1 + 1e-9) for new, old in zip(better, factors)):
            return better
        factors = better


def rake(cells: DataFrame, targets: dict[str, float | dict[str, float]], folder: str,
         budget: float | None = None) -> DataFrame:
    """Add ``weight`` to ``cells`` (one row for each combination, with ``tokens``) so that every target holds.

    A target is a share for each value of its column, or a number: then every
    value's target is its present share to that power, which evens out the
    shares below 1.  Values without a share get weight 0.  With a ``budget``,
    the share of all tokens to keep, no cell weighs more than its tokens can
    give, and what a value lacks is spread over the others of its column.
    Intermediate weights are written below ``folder``.
    """
    spark = cells.sparkSession
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    weighed = cells.withColumn("weight", F.col("tokens") / F.lit(float(max(total, 1))))
    for column, target in targets.items():
        own = F.sum("weight").over(Window.partitionBy(column))
        if isinstance(target, dict):
            share = F.coalesce(*(F.when(F.col(column) == value, F.lit(float(s))) for value, s in target.items()), F.lit(0.0))
        else:
            share = F.when(own > 0, F.pow(own, F.lit(float(target)))).otherwise(0.0)
        weighed = weighed.withColumn(f"want_{column}", share).withColumn(
            f"part_{column}", F.when(own > 0, F.col("weight") / own * F.col(f"want_{column}")).otherwise(0.0))
    # The targets of values that occur add up to 1.
    sums = weighed.agg(*(F.sum(f"part_{c}").alias(c) for c in targets)).first()
    for column in targets:
        weighed = weighed.withColumn(f"want_{column}", F.col(f"want_{column}") / F.lit(sums[column] or 1.0))
    if budget is not None:
        weighed = weighed.withColumn("room", F.col("weight") / F.lit(float(budget)))
        parts = weighed.select("room", *(f"part_{c}" for c in targets))
        factors = fill(parts, [f"part_{c}" for c in targets], F.col("room"), 1.0)
        for column, factor in zip(targets, factors):
            supply = F.sum("room").over(Window.partitionBy(column))
            weighed = weighed.withColumn(f"want_{column}", F.least(
                F.col(f"want_{column}") * F.lit(factor * (sums[column] or 1.0)), supply))
    weighed = weighed.drop(*(f"part_{c}" for c in targets))
    for look in range(LOOKS):
        for _ in range(SWEEPS):
            for column in targets:
                own = F.sum("weight").over(Window.partitionBy(column))
                scaled = F.when(own > 0, F.col("weight") * F.col(f"want_{column}") / own).otherwise(0.0)
                weighed = weighed.withColumn("weight", scaled if budget is None else F.least(scaled, "room"))
        weighed.write.parquet(f"{folder}/weights-{look}")
        weighed = spark.read.schema(weighed.schema).parquet(f"{folder}/weights-{look}")
        errors = weighed
        for column in targets:
            errors = errors.withColumn(
                f"off_{column}", F.abs(F.sum("weight").over(Window.partitionBy(column)) - F.col(f"want_{column}")))
        worst = errors.agg(F.max(F.greatest(F.lit(0.0), *(F.col(f"off_{c}") for c in targets)))).first()[0]
        if not worst or worst < TOLERANCE:
            break
    return weighed.drop("room", *(f"want_{c}" for c in targets))


def mix_documents(docs: DataFrame, targets: dict[str, float | dict[str, float]], id_col: str = "doc_id",
                  text_col: str = "text", seed: int = 7, budget: float | None = None) -> DataFrame:
    """Add to each document its ``n_tokens`` (words), sampling ``probability`` and whether it is ``sampled``.

    ``targets`` names columns of ``docs`` and the token shares they should
    have, as in ``rake``.  ``budget`` is the share of all words to keep.  Cells
    that have too few words for their target at that size are kept whole, and
    the others fill the budget.  Without a budget every target holds exactly:
    the cell that needs its documents most keeps them all, and the others only
    as many as fit to it, so one tiny cell can cost most of the corpus.  No
    document is repeated.
    The choice depends on the id and ``seed`` only.  Null values of a column
    are a value of their own; texts without words have no weight and follow
    their cell.  Columns of ``docs`` named like an added one are replaced.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    counted = docs.withColumn("n_tokens", F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long"))
    cells = counted.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens"))
    cells.write.parquet(f"{folder}/cells")
    cells = docs.sparkSession.read.schema(cells.schema).parquet(f"{folder}/cells")
    raked = rake(cells, targets, folder, budget).withColumn(
        "ratio", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0))
    if budget is None:
        factor = 1 / (raked.agg(F.max("ratio")).first()[0] or 1.0)
    else:
        total = raked.agg(F.sum("tokens")).first()[0] or 0
        factor = fill(raked, ["weight"], F.col("tokens").cast("double"), budget * total)[0]
    names = {c: f"_cell_{k}" for k, c in enumerate(targets)}
    ratios = raked.select(*(F.col(c).alias(n) for c, n in names.items()),
                          F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("ratio") * F.lit(factor))).otherwise(1.0).alias("_cell_ratio"))
    same = F.lit(True)
    for column, name in names.items():
        same = same & counted[column].eqNullSafe(ratios[name])
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (counted.drop("probability", "sampled").join(ratios, same)
            .withColumn("probability", F.col("_cell_ratio")).withColumn("sampled", chance < F.col("_cell_ratio"))
            .drop("_cell_ratio", *names.values()))


#: Shares to the power 0.85: large sources, languages and topics shrink a little.
FLATTENED = {"source": 0.85, "lang": 0.85, "topic": 0.85}
#: Share of the words to keep.  More would leave small languages short of their target.
KEPT_WORDS = 0.8


def mixing_report(spark, data_dir: str) -> DataFrame:
    """Sampling probability and choice for every document, with evened-out sources, languages and topics."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).withColumn("topic", text_form(F.col("text")))
    return mix_documents(docs, FLATTENED, budget=KEPT_WORDS).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
