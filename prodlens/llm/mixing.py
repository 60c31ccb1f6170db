"""Mix documents to target token shares by iterative proportional fitting.

The corpus is summed into cells, one for each combination of the dimensions. Raking
scales the cells to the target shares of one dimension after the other until all hold
at once. A document's chance to be drawn is then its cell's scale, relative to the
largest, so that the drawn tokens have the target shares in every dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prodlens.session import materialize

#: Cells hold named categories only; all others of a dimension count as one.
OTHER = "(other)"
#: Rakings over all dimensions between two looks at the error.
SWEEPS = 8


def categories(column: Column, wanted: dict[str, float]) -> Column:
    """The column's value if it has a target, else ``OTHER``."""
    return F.when(column.isin(*wanted), column).otherwise(F.lit(OTHER)) if wanted else F.lit(OTHER)


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], tolerance: float, max_sweeps: int) -> DataFrame:
    """Add ``weight`` to the cells so that its sums have the target shares.

    ``cells`` has a column for each dimension and ``tokens``. Categories without a target
    keep their share of the corpus; the named ones that occur divide the rest between
    them in proportion to their targets.
    """
    whole = Window.partitionBy()
    fitted = cells.coalesce(1).withColumn("weight", F.col("tokens") / F.sum("tokens").over(whole))
    for d, wanted in targets.items():
        group = Window.partitionBy(d)
        share, asked = F.sum("weight").over(group), F.coalesce(F.create_map(
            *(F.lit(x) for pair in wanted.items() for x in pair))[F.col(d)], F.lit(0.0)) if wanted else F.lit(0.0)
        first = F.row_number().over(group.orderBy(*targets)) == 1
        fitted = fitted.withColumns({"share": share, "asked": asked, "first": first})
        named = F.sum(F.when(F.col("first"), F.col("asked"))).over(whole)
        free = F.coalesce(F.sum(F.when(F.col(d) != OTHER, F.col("weight"))).over(whole), F.lit(0.0))
        fitted = fitted.withColumn(f"target_{d}", F.when(F.col(d) == OTHER, F.col("share")).otherwise(
            F.try_divide(F.col("asked") * free, named))).drop("share", "asked", "first")
    for _ in range(0, max_sweeps, SWEEPS):
        for d in [*targets] * SWEEPS:
            fitted = fitted.withColumn("weight", F.coalesce(F.try_divide(
                F.col("weight") * F.col(f"target_{d}"), F.sum("weight").over(Window.partitionBy(d))), F.lit(0.0)))
        fitted = materialize(fitted)
        off = [F.max(F.abs(F.col(f"sum_{d}") - F.col(f"target_{d}"))) for d in targets]
        error = fitted.withColumns({f"sum_{d}": F.sum("weight").over(Window.partitionBy(d)) for d in targets}).select(
            F.greatest(*off, F.lit(0.0))).first()[0]
        if error is None or error <= tolerance:
            break
    return fitted


def mix(docs: DataFrame, dimensions: dict[str, Column], targets: dict[str, dict[str, float]], tokens: Column, *,
        key: str = "doc_id", keep: list[str] | None = None, seed: int = 0, tolerance: float = 1e-6,
        max_sweeps: int = 64, name: str = "mix") -> DataFrame:
    """Every document with a struct: its dimensions, tokens, chance to be drawn and whether it is.

    ``dimensions`` and ``targets`` have the same keys; targets are positive and matter in
    proportion. The draw is a hash of ``key`` and ``seed``, so a rerun draws the same
    documents; rows with equal keys go together. Null categories count as others; a
    document without tokens has its cell's chance, or 0 if the cell has no tokens at all.
    A target that occurs nowhere is left out. If no mix meets all targets at once, as when
    a language occurs in one source only, the fit stops after ``max_sweeps`` nearest to it.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != name]
    fields = {d: F.coalesce(column.cast("string"), F.lit(OTHER)) for d, column in dimensions.items()}
    rows = docs.select(*(F.col(f"`{c}`") for c in keep), F.struct(
        *(value.alias(d) for d, value in fields.items()), F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("draw")).alias(name))
    cell = {d: categories(F.col(f"{name}.{d}"), targets[d]) for d in dimensions}
    cells = rows.groupBy(*(value.alias(d) for d, value in cell.items())).agg(F.sum(f"{name}.tokens").alias("tokens"))
    fitted = rake(cells, targets, tolerance, max_sweeps)
    scale = F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0))
    chances = fitted.withColumn("scale", scale).select(
        F.struct(*dimensions).alias("_cell"), F.coalesce(F.try_divide("scale", F.max("scale").over(Window.partitionBy())), F.lit(0.0)).alias("_chance"))
    # As many rows as there are combinations of named categories.
    joined = rows.withColumn("_cell", F.struct(*(value.alias(d) for d, value in cell.items()))).join(F.broadcast(chances), "_cell", "left")
    lot = F.pmod(F.col(f"{name}.draw"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return joined.select(*(F.col(f"`{c}`") for c in keep), F.struct(
        *(F.col(f"{name}.{d}").alias(d) for d in dimensions), F.col(f"{name}.tokens").alias("tokens"),
        F.col("_chance").alias("chance"), (lot < F.col("_chance")).alias("drawn")).alias(name))
