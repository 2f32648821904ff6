"""Effects of measured causes, controlled for groups that have levels of their own.

Each factor, such as the date or the airport, adds a constant per value.  There
may be tens of thousands of them, far too many for one column each.  Instead the
constants are taken out of the outcome and of every cause, and the effects are
fitted on what remains; this gives exactly the least-squares slopes of the whole
model.

The rows are read once and reduced to counts of how often two values meet.
Conjugate gradients then multiply that sparse table with a vector once a step;
only vectors with one number per constant reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeweather.workspace import ensure_checkpoint_dir

# Accuracy to which the constants are solved, relative to where the solver starts.
TOLERANCE = 1e-12
# A cause counts as determined by the rest if less than this share of its length remains.
REMAINDER = 1e-7


def _meetings(cells: DataFrame) -> DataFrame:
    """a, b, n: how many rows have both constants; with a = b, how many have that one."""
    sides = cells.select(F.explode("constants").alias("a"), "constants", "n")
    return sides.select("a", F.explode("constants").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _solve(meetings: DataFrame, names: pa.Array, n_rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The constants that fit `sums`, the totals over each constant's rows, one column per variable."""
    spark = meetings.sparkSession
    columns = [f"v{i}" for i in range(sums.shape[1])]
    place = {name: i for i, name in enumerate(names.to_pylist())}

    def multiplied(vectors: np.ndarray) -> np.ndarray:
        table = spark.createDataFrame(pa.table([names, *vectors.T.copy()], names=["b", *columns]))
        found = meetings.join(table, "b").groupBy("a").agg(*[F.sum(F.col("n") * F.col(c)).alias(c) for c in columns])
        found = found.toArrow()
        out = np.zeros_like(vectors)
        out[[place[name] for name in found["a"].to_pylist()]] = np.stack([found[c].to_numpy() for c in columns], axis=1)
        return out

    def ratio(above: np.ndarray, below: np.ndarray) -> np.ndarray:
        return np.divide(above, below, out=np.zeros_like(above), where=below > 0)

    solved, rest = np.zeros_like(sums), sums.copy()
    scaled = rest / n_rows[:, None]
    way, size = scaled, (rest * scaled).sum(axis=0)
    enough = size * TOLERANCE**2
    # In exact arithmetic as many steps as there are constants are always enough.
    for _ in range(2 * len(names)):
        if (size <= enough).all():
            break
        product = multiplied(way)
        step = ratio(size, (way * product).sum(axis=0))
        solved += step * way
        rest -= step * product
        scaled = rest / n_rows[:, None]
        before, size = size, (rest * scaled).sum(axis=0)
        way = scaled + ratio(size, before) * way
    return solved


def controlled_effects(rows: DataFrame, outcome: str, causes: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """term, effect, n: the least-squares slope of `outcome` on each of `causes`.

    All slopes and one constant for every value of every factor are fitted together,
    without a penalty.  The effect is NULL where the rows don't determine it: a
    cause that follows from the factors or from the other causes.  Rows with a NULL
    outcome or cause don't count; NULL is a value of a factor like any other.  `n` is
    the number of rows that count.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = [F.concat(F.lit(f"{i}"), F.coalesce(F.concat(F.lit("="), F.col(f).cast("string")), F.lit(""))) for i, f in enumerate(factors)]
    variables = [outcome, *causes]
    # Flights of one carrier, route and day share all that the model knows of them.
    cells = (
        rows.dropna(subset=variables)
        .groupBy(F.array(*names).alias("constants"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(causes, 1)])
        .agg(F.count(F.lit(1)).alias("n"), F.avg(outcome).alias("x0"))
        .checkpoint()
    )
    xs = [f"x{i}" for i in range(len(variables))]
    totals = cells.select(F.explode("constants").alias("name"), "n", *xs).groupBy("name").agg(
        F.sum("n").cast("double").alias("n"), *[F.sum(F.col("n") * F.col(x)).alias(x) for x in xs]
    ).toArrow()
    level, n_rows = totals["name"].combine_chunks(), totals["n"].to_numpy()
    solved = _solve(_meetings(cells).checkpoint(), level, n_rows, np.stack([totals[x].to_numpy() for x in xs], axis=1))

    constants = rows.sparkSession.createDataFrame(pa.table([level, *solved.T.copy()], names=["name", *xs]))
    left = cells
    for i in range(len(factors)):
        own = constants.select(F.col("name").alias("_name"), *[F.col(x).alias(f"_{x}") for x in xs])
        left = left.join(own, F.get("constants", F.lit(i)) == F.col("_name")).select(
            "constants", "n", *[(F.col(x) - F.col(f"_{x}")).alias(x) for x in xs]
        )
    pairs = [(i, j) for i in range(len(xs)) for j in range(i, len(xs))]
    found = left.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.sum(F.col("n") * F.col(xs[i]) * F.col(xs[j])) for i, j in pairs]
    ).first()
    square = np.zeros((len(xs), len(xs)))
    for (i, j), value in zip(pairs, found[1:], strict=True):
        square[i, j] = square[j, i] = value or 0.0
    lengths = cells.agg(*[F.sum(F.col("n") * F.col(x) * F.col(x)) for x in xs]).first()
    effects = []
    for i, cause in enumerate(causes, 1):
        others = [j for j in range(1, len(xs)) if j != i]
        # The share of the other causes in this one leaves both sides.
        share = np.linalg.pinv(square[np.ix_(others, others)], rcond=REMAINDER**2) @ square[others, i]
        own = square[i, i] - square[i, others] @ share
        known = own > REMAINDER**2 * (lengths[i] or 0.0)
        effects.append((cause, float((square[i, 0] - square[0, others] @ share) / own) if known else None, found["n"]))
    return rows.sparkSession.createDataFrame(effects, "term string, effect double, n bigint")


def precip_effect(clean: DataFrame, precip: DataFrame) -> DataFrame:
    """Minutes of arrival delay per inch of precipitation at the departure and at the arrival airport.

    Controlled for the date (and so the weekday), the carrier and both airports
    (and so their location).  Only flights that arrived, between airports with a
    measurement on that day, count.
    """
    measured = precip.where(F.col("cumulative_pcpn").isNotNull())
    rows = clean.select("fl_date", "op_carrier", "origin", "dest", "arr_delay").where(F.col("arr_delay").isNotNull())
    for airport, name in (("origin", "pcpn_dep"), ("dest", "pcpn_arr")):
        there = measured.select(F.col("date").alias("fl_date"), F.col("faa").alias(airport), F.col("cumulative_pcpn").alias(name))
        rows = rows.join(there, ["fl_date", airport])
    return controlled_effects(rows, "arr_delay", ["pcpn_dep", "pcpn_arr"], ["fl_date", "op_carrier", "origin", "dest"])
