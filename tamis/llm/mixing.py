"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised; a smaller exponent
makes the shares more equal. Bisection finds the smallest that keeps within a target entropy and
repeats no source more often than allowed. The weights are then realised: every source is read in
an order permuted anew for each pass until its token budget is used up, and all sources are
spread evenly over the blocks of the mixture.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tamis.session import stage

STEPS = 60  # halvings of the exponent's interval
DRAWS = 1 << 40
SLICES = 4096  # parts of a source among which the end of its budget is looked for


def weights_at(tokens: list[int], exponent: float) -> list[float]:
    total = sum(tokens)
    raised = [(t / total) ** exponent for t in tokens]
    return [r / sum(raised) for r in raised]


def entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w)


def passes_at(tokens: list[int], exponent: float) -> list[float]:
    """Passes over each source when the source read least often is read exactly once."""
    rates = [w / t for w, t in zip(weights_at(tokens, exponent), tokens)]
    return [r / min(rates) for r in rates]


def bisect(good: Callable[[float], bool]) -> float:
    """The smallest number from 0 to 1 where ``good`` holds, if it changes once at most."""
    low, high = 0.0, 1.0
    if good(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if good(middle) else (middle, high)
    return high


def find_exponent(tokens: list[int], max_passes: float | None = None,
                  target_entropy: float | None = None) -> float:
    """The exponent that flattens the shares as far as both limits allow.

    ``max_passes`` limits how often any source is read; ``target_entropy`` (a share of the
    largest possible entropy, 0 to 1) is not exceeded, unless the natural shares already do.
    """
    def good(a: float) -> bool:
        return ((max_passes is None or max(passes_at(tokens, a)) <= max_passes)
                and (target_entropy is None or len(tokens) < 2
                     or entropy(weights_at(tokens, a)) <= target_entropy * math.log(len(tokens))))
    return bisect(good)


def word_count(text: Column) -> Column:
    """Words of a text by blanks, the token measure used where no counts are given."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def _draw(key: Column, epoch: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, epoch, F.lit(seed)), F.lit(DRAWS))


def mix_sources(documents: DataFrame, max_passes: float | None = 2.0,
                target_entropy: float | None = None, budget: int | None = None,
                block_tokens: int = 10_000_000, key: str = "doc_id", source: str = "source",
                text: str = "text", seed: int = 0) -> DataFrame:
    """The mixture: one row per reading of a document, with its place in the training order.

    Adds ``n_tokens`` (words), ``epoch`` (0 for the first pass), ``mix_block`` and ``mix_order``.
    Read by block and then order, the rows form a sequence in which every block has about the
    target weights and ``block_tokens`` tokens. Without a ``budget`` of tokens the mixture is as
    large as it must be to read every document at least once. A source reaches its share of the
    budget to within one document. Documents without words weigh nothing and are read in every
    full pass; NULL sources form one source. Existing columns of the added names are replaced,
    and names starting with ``_tamis_`` are reserved.
    """
    rows = documents.drop("n_tokens", "epoch", "mix_block", "mix_order")
    counted = stage(rows.select(F.col(key).alias("id"), F.col(source).alias("name"),
                                word_count(F.col(text)).cast("bigint").alias("n")), "doc_tokens")
    sizes = {r[0]: r[1] for r in counted.groupBy("name").agg(F.sum("n")).collect()}
    tokens = {k: v for k, v in sizes.items() if v}
    names = list(tokens)
    exponent = find_exponent(list(tokens.values()), max_passes, target_entropy) if tokens else 1.0
    shares = weights_at(list(tokens.values()), exponent) if tokens else []
    total = budget or max((t / w for t, w in zip(tokens.values(), shares)), default=0)
    passes = {k: total * w / tokens[k] for k, w in zip(names, shares)}
    blocks = max(1, round(total / block_tokens))

    kind = counted.schema["name"].dataType.simpleString()
    plan = [(k, int(passes.get(k, 1.0) + 1e-9), t) for k, t in sizes.items()]
    plan = [(k, full, max(0.0, passes.get(k, 1.0) - full) * t) for k, full, t in plan]
    # Stored, so that Spark knows its size and can spare the documents a shuffle.
    limits = stage(documents.sparkSession.createDataFrame(
        plan, f"name {kind}, full int, rest double"), "mix_plan")
    limits = stage(last_draws(counted, limits, seed), "mix_limits")
    limits = limits.select([F.col(c).alias(f"_tamis_{c}") for c in limits.columns])
    joined = rows.join(limits, F.col(source).eqNullSafe(F.col("_tamis_name")), "left")
    full = F.col("_tamis_full")
    partial = _draw(F.col(key), full, seed) <= F.col("_tamis_last")
    readings = full + F.coalesce(partial, F.lit(False)).cast("int")
    epochs = F.sequence(F.lit(0), readings - 1)
    joined = joined.withColumn("n_tokens", word_count(F.col(text)).cast("bigint"))
    read = joined.where(readings > 0).withColumn("epoch", F.explode(epochs)).drop(*limits.columns)
    draw = _draw(F.col(key), F.col("epoch"), seed + 1)
    return read.withColumns({"mix_block": F.pmod(draw, F.lit(blocks)).cast("bigint"),
                             "mix_order": draw})


def last_draws(counted: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``name, full, last``: a source's full passes and the largest draw of its partial pass.

    Draws are uniform. The tokens of each slice of draws are added up first, and only the slice
    in which a source's budget ends is looked at document by document.
    """
    same = F.col("name").eqNullSafe(F.col("_name"))
    partial = plan.where("rest > 0").withColumnRenamed("name", "_name")
    draws = (counted.join(partial, same).drop("_name")
             .withColumn("draw", _draw(F.col("id"), F.col("full"), seed))
             .withColumn("slice", F.floor(F.col("draw") / (DRAWS // SLICES)).cast("int")))
    in_order = W.partitionBy("name")
    before = F.sum("tokens").over(in_order.orderBy("slice")) - F.col("tokens")
    ends = (draws.groupBy("name", "rest", "slice").agg(F.sum("n").alias("tokens"))
            .withColumn("before", before).where(F.col("before") <= F.col("rest"))
            .groupBy("name", "rest").agg(F.max("slice").alias("slice"),
                                         F.max_by("before", "slice").alias("before")))
    ends = stage(ends.select(F.col("name").alias("_name"), F.col("slice").alias("_slice"),
                             (F.col("rest") - F.col("before")).alias("left")), "mix_slices")
    inside = (draws.join(ends, same & (F.col("slice") == F.col("_slice")))
              .withColumn("sum", F.sum("n").over(in_order.orderBy("draw", "id")))
              .where(F.col("sum") <= F.col("left")).groupBy("_name").agg(F.max("draw").alias("last")))
    start = F.col("_slice").cast("bigint") * (DRAWS // SLICES) - 1
    last = ends.join(inside.withColumnRenamed("_name", "_same"),
                     F.col("_name").eqNullSafe(F.col("_same")), "left")
    last = last.select("_name", F.coalesce("last", start).alias("last"))
    return plan.join(last, same, "left").select("name", "full", "last")
