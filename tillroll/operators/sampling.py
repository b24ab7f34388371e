"""Exact, repeatable samples and hold-out splits.

``DataFrame.sample`` and ``randomSplit`` return only about the asked share,
and which rows they return depends on partitioning. Here every row gets a
128-bit key hashed from its values and a seed; the sample is the
``round(frac * n)`` rows with the smallest keys (half to even), so its size is
exact and its rows are the same however the data is split.

Finding the cut does not sort the data or pass it through one task. The keys
are read 16 bits at a time: each pass counts the rows of the still-open
region per 16-bit digit (at most 65,536 small rows reach Spark's driver), which
fixes one more digit of the cut, until the cut falls between two keys. Only
copies of one row have equal keys in the end; when such copies straddle the cut,
the right number of them is produced from one. If the sample is drawn by some
columns only, rows that agree in those are told apart by their other columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.hashing import content_hash

H1, H2 = "_h1", "_h2"      # hashed from the columns that the sample is drawn by
H3, H4 = "_h3", "_h4"      # and from all columns


def sample_size(n: int, frac: float) -> int:
    """``round(frac * n)``, half to even, computed on decimals."""
    return int((Decimal(str(frac)) * n).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def with_sample_keys(df: DataFrame, seed: int, cols: list[str] | None = None) -> DataFrame:
    """Add each row's sample key: 128 bits from ``cols``, 128 from all columns."""
    every, cols = df.columns, list(cols or df.columns)
    return df.withColumns({H1: content_hash(cols, seed, "k1"), H2: content_hash(cols, seed, "k2"),
                           H3: content_hash(every, seed, "k3"), H4: content_hash(every, seed, "k4")})


def sample_order() -> list[Column]:
    """Sort order of rows in the sample (smallest key first)."""
    return [F.col(H1), F.col(H2)]


def _digits() -> list[Column]:
    out = []
    for h in (H1, H2, H3, H4):
        c = F.col(h)
        out += [F.shiftright(c, 48),
                F.shiftright(c, 32).bitwiseAND(0xFFFF),
                F.shiftright(c, 16).bitwiseAND(0xFFFF),
                c.bitwiseAND(0xFFFF)]
    return out


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


@dataclass
class Cut:
    """Where the ``k`` smallest keys end.

    ``before``: rows certainly chosen. ``region``: copies of one row at the
    cut, of which ``need`` are chosen; ``mode`` is 'none' without a region and
    'copies' with one.
    """
    before: Column
    region: Column
    need: int
    region_rows: int
    mode: str


def _histogram(region: DataFrame, digit: Column) -> list:
    """Row counts per value of one 16-bit digit (at most 65,536 rows)."""
    return region.groupBy(digit.alias("_d")).count().orderBy("_d").collect()


def find_cut(keyed: DataFrame, k: int, n: int, first_hist: list | None = None) -> Cut:
    """Locate the cut below the ``k`` smallest keys of ``keyed`` (``n`` rows).

    ``first_hist`` may pass in the histogram of the top digit when the
    caller already has it (it also gives ``n``).
    """
    if k <= 0:
        return Cut(F.lit(False), F.lit(False), 0, 0, "none")
    if k >= n:
        return Cut(F.lit(True), F.lit(False), 0, 0, "none")
    fixed: list[Column] = []
    before_terms: list[Column] = []
    need = k
    region_rows = n
    for level, digit in enumerate(_digits()):
        if level == 0 and first_hist is not None:
            hist = first_hist
        else:
            hist = _histogram(keyed.filter(_all(fixed)) if fixed else keyed, digit)
        below = 0
        boundary, bcount = None, 0
        for row in hist:
            if below + row["count"] >= need:
                boundary, bcount = row["_d"], row["count"]
                break
            below += row["count"]
        before_terms.append(_all(fixed + [digit < F.lit(boundary)]))
        fixed.append(digit == F.lit(boundary))
        need -= below
        region_rows = bcount
        if need == bcount:
            before_terms.append(_all(fixed))
            return Cut(_any(before_terms), F.lit(False), 0, 0, "none")
    return Cut(_any(before_terms), _all(fixed), need, region_rows, "copies")


def _replicate(one_row: DataFrame, times: int) -> DataFrame:
    """``times`` copies of a one-row frame, produced in parallel."""
    spark = one_row.sparkSession
    slices = max(1, min(10_000, times // 100_000 + 1))
    copies = spark.range(0, times, numPartitions=slices).select(F.lit(0).alias("_j"))
    return copies.join(F.broadcast(one_row.limit(1).withColumn("_j", F.lit(0))), "_j").drop("_j")


def label_sample(df: DataFrame, frac: float, seed: int, cols: list[str] | None = None,
                 flag: str = "_chosen") -> DataFrame:
    """Every row of ``df`` once, with boolean ``flag`` true for exactly
    ``round(frac * n)`` rows chosen by smallest sample key. Keeps the key
    columns ``_h1``/``_h2`` for callers that need sample order."""
    keyed = with_sample_keys(df, seed, cols)
    top = _histogram(keyed, _digits()[0])
    n = sum(row["count"] for row in top)
    k = sample_size(n, frac)
    cut = find_cut(keyed, k, n, top)
    rest = keyed.filter(~cut.region).withColumn(flag, cut.before)
    if cut.mode == "none":
        return rest
    region = keyed.filter(cut.region)
    chosen = _replicate(region, cut.need).withColumn(flag, F.lit(True))
    left = _replicate(region, cut.region_rows - cut.need).withColumn(flag, F.lit(False))
    return rest.unionByName(chosen).unionByName(left)


def sample_exact(df: DataFrame, frac: float, seed: int = 42, cols: list[str] | None = None) -> DataFrame:
    """Exactly ``round(frac * n)`` rows of ``df``, none twice, the same for the
    same seed and data however partitioned."""
    labelled = label_sample(df, frac, seed, cols)
    return labelled.filter(F.col("_chosen")).select(*df.columns)


def holdout_split(df: DataFrame, frac: float, seed: int = 42, cols: list[str] | None = None,
                  out: str = "split", chosen: str = "holdout", rest: str = "master") -> DataFrame:
    """Every row once with ``out`` = ``chosen`` for exactly ``round(frac * n)``
    rows and ``rest`` for the others: disjoint, complete and repeatable."""
    labelled = label_sample(df, frac, seed, cols)
    return labelled.select(*df.columns, F.when(F.col("_chosen"), F.lit(chosen)).otherwise(F.lit(rest)).alias(out))
