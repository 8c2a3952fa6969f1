"""Mixing a corpus to target weights by iterative proportional fitting.

Documents fall into cells, one for each combination of source, language and
topic. The cells' token weights are scaled to the target shares of each of these
in turn, again and again, until all agree. A cell's documents are then sampled
with the probability that gives the cell its weight within the token budget; a
cell that is too small for its weight is taken whole, and the others make up for
it.

Only cells are raked, of which there are few; documents are counted and chosen
where they are read. Everything is a DataFrame expression.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.session import shared_dir

log = logging.getLogger(__name__)

#: What shows a topic, tried in this order: parts of the text in any case, of which one
#: must occur, and a pattern that must then hold too, if any. "general" if nothing fits.
TOPICS = {
    "legal": (("license", "licence", "copyright", "warrant"), None),
    "technical": (("http://", "https://", "password", "token", "{\n", "}\n", ";\n"), None),
    "contact": (("@", "+"), r"[\w.+-]@[\w-]+\.\w|\+\d[\d ()-]{7}"),
}
#: Raking gives up once 15 passes leave more than this part of what was off.
STUCK = 0.99
#: Cells that are sent to all executors instead of being joined by a shuffle.
BROADCAST_CELLS = 100_000


def topic_of(text_col: str, topics: Mapping[str, tuple[Sequence[str], str | None]] = TOPICS) -> Column:
    """The first topic that the text shows."""
    def first(text: Column) -> Column:
        found = F.lit("general")
        for name, (parts, pattern) in reversed(topics.items()):
            shown = reduce(Column.__or__, [text.contains(part) for part in parts])
            found = F.when(shown & text.rlike(pattern) if pattern else shown, name).otherwise(found)
        return found

    # A lambda's argument is lower-cased once, however often it is looked at.
    return F.transform(F.array(F.lower(text_col)), first)[0]


def count_tokens(text_col: str) -> Column:
    """Words and signs of a text; null counts as empty."""
    # One character is left of each word, and no white space.
    left = F.regexp_replace(text_col, r"([\p{L}\p{N}])[\p{L}\p{N}]*+\s*+|\s++", "$1")
    return F.coalesce(F.length(left), F.lit(0)).cast("long")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | None], power: float = 0.7,
         tolerance: float = 1e-4) -> DataFrame:
    """``cells`` (with ``tokens``) and their fitted ``weight``, which sums to 1.

    ``targets`` names the columns and the share of each value; None tempers the
    shares the cells have, so that small values get more. Values without a
    target, and cells without tokens, get weight 0. Shares end within ``tolerance``
    of their targets. If they can't all be met, the last column's are, and the
    largest gap is logged.
    """
    shared_dir(cells.sparkSession)

    def total(value: Column | str, *by: str) -> Column:
        return F.sum(value).over(Window.partitionBy(*by))

    # One partition holds all cells, so the windows need no shuffle.
    rows = cells.coalesce(1).withColumn("weight", F.col("tokens").cast("double"))
    for column, shares in targets.items():
        if shares is None:
            target = F.pow(total("weight", column), power)
        else:
            given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
            target = F.coalesce(given[F.col(column)], F.lit(0.0))
        name, alike = f"to_{column}", F.count(F.lit(1)).over(Window.partitionBy(column))
        rows = (rows.withColumn(name, target).withColumn("alike", F.col(name) / alike)
                .withColumn(name, F.try_divide(name, total("alike"))).drop("alike"))
    first = next(iter(targets))
    gap = math.inf
    while gap >= tolerance:
        for column in [*targets] * 5:
            fitted = F.try_divide(F.col("weight") * F.col(f"to_{column}"), total("weight", column))
            rows = rows.withColumn("weight", F.coalesce(fitted, F.lit(0.0)))
        rows = rows.checkpoint()
        off = rows.groupBy(first).agg(F.abs(F.sum("weight") - F.max(f"to_{first}")).alias("off"))
        before, gap = gap, off.agg(F.max("off")).first()[0] or 0.0
        if gap >= tolerance and gap > STUCK * before:
            log.warning("targets contradict each other: shares of %s stay up to %.4f off", first, gap)
            break
    return rows.withColumn("weight", F.coalesce(F.try_divide("weight", total("weight")), F.lit(0.0))
                           ).select(*cells.columns, "weight")


def probabilities(raked: DataFrame, keep: float) -> DataFrame:
    """Adds each cell's ``probability``, so that ``keep`` of all tokens are
    expected and weights are met as far as cells have the tokens for them. Cells
    without tokens are kept."""
    names = [name for name in raked.columns if name not in ("tokens", "weight")]
    scarce, all_cells = Window.orderBy(F.desc("demand"), *names), Window.partitionBy()
    before = F.sum("tokens").over(scarce.rowsBetween(Window.unboundedPreceding, -1))
    others = F.sum("weight").over(scarce.rowsBetween(0, Window.unboundedFollowing))
    budget = F.lit(keep) * F.sum("tokens").over(all_cells)
    # Cells are taken whole, the scarcest first, until the next has enough.
    scale = F.try_divide(budget - F.coalesce(before, F.lit(0)), others)
    enough = F.max(F.when(F.col("scale") * F.col("demand") <= 1, F.col("scale"))).over(all_cells)
    return (raked.coalesce(1).withColumn("demand", F.try_divide("weight", "tokens"))
            .withColumn("scale", scale).withColumn("scale", enough)
            .withColumn("probability", F.coalesce(F.least(F.lit(1.0), F.col("scale") * F.col("demand")), F.lit(1.0)))
            .drop("demand", "scale"))


def sampling(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | None], keep: float = 0.8,
             id_col: str = "doc_id", text_col: str = "text", tokens_col: str | None = None,
             seed: int = 17) -> DataFrame:
    """``docs`` with ``mix_tokens``, ``mix_probability`` and ``mix_chosen``.
    Columns whose names begin with ``mix_`` are replaced. Tokens are words and signs,
    unless ``tokens_col`` names a column of counts; a null count is 0.

    Nulls are values of their own. The choice follows from a document's id and
    text, so repeated rows share it, and so does a retried task.
    """
    docs = docs.drop(*(name for name in docs.columns if name.startswith("mix_") and name != tokens_col))
    docs = docs.withColumn("mix_tokens", F.coalesce(tokens_col, F.lit(0)).cast("long") if tokens_col
                           else count_tokens(text_col))
    cells = docs.groupBy(*targets).agg(F.sum("mix_tokens").alias("tokens"))
    rates = probabilities(rake(cells, targets), keep).checkpoint()
    keys = {name: f"mix_{name}" for name in targets}
    rates = rates.withColumnsRenamed(keys | {"probability": "mix_probability"}).drop("tokens", "weight")
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same = [F.col(name).eqNullSafe(F.col(key)) for name, key in keys.items()]
    chance = F.pmod(F.xxhash64(F.lit(seed), id_col, text_col), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (docs.join(rates, same).drop(*keys.values())
            .withColumn("mix_chosen", chance < F.col("mix_probability")))
