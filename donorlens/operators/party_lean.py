"""Placing donors and committees between two parties by whom they share money with.

Committees of the two parties score 0 and 1. Every donor's score is the weighted mean of its
committees' scores, every other committee's that of its donors. Only the scores of the other
committees are unknown, a few thousand numbers at most, so they are solved by conjugate
gradients: Spark multiplies the donors' gifts with the current numbers, one small aggregate
per step, until a bound on the error of every score holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_PARTY, SECOND_PARTY = "DEM", "REP"
MAX_STEPS = 1000


def party_scores(committees: DataFrame, first: str = FIRST_PARTY, second: str = SECOND_PARTY) -> DataFrame:
    """``(recipient_id, fixed)``: 0 for committees only ever listed with ``first``, 1 with ``second``."""
    party = F.col("cmte_pty_affiliation")
    seen = committees.groupBy(F.col("cmte_id").alias("recipient_id")).agg(
        F.max(F.coalesce(party == first, F.lit(False))).alias("a"), F.max(F.coalesce(party == second, F.lit(False))).alias("b")
    )
    return seen.where("a != b").select("recipient_id", F.col("b").cast("double").alias("fixed"))


class _Shares:
    """Gifts of the donors that have an unplaced committee, as a matrix that Spark multiplies."""

    def __init__(self, pairs: DataFrame, places: DataFrame):
        joined = pairs.join(F.broadcast(places), "recipient_id", "left")
        free = F.when(F.col("place").isNotNull(), F.struct("place", "weight"))
        self.donors = (
            joined.groupBy("donor_key")
            .agg(
                F.sum("weight").alias("total"),
                F.coalesce(F.sum(F.when(F.col("fixed") == 0, F.col("weight"))), F.lit(0.0)).alias("first"),
                F.coalesce(F.sum(F.when(F.col("fixed") == 1, F.col("weight"))), F.lit(0.0)).alias("second"),
                F.collect_list(free).alias("free"),
            )
            .where(F.size("free") > 0)
            .select("total", "first", "second", F.col("free.place").alias("places"), F.col("free.weight").alias("weights"))
            .checkpoint()
        )

    def spread(self, values: np.ndarray, fixed: tuple[str, ...] = ()) -> np.ndarray:
        """For each unplaced committee, its donors' scores times their gifts to it, summed.

        Column k of ``values`` holds the committees' scores, ``fixed[k]`` names the donors'
        column for the gifts to placed committees that count as 1.
        """
        names = ["place", *[f"v{k}" for k in range(values.shape[1])]]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros_like(values)
            for batch in batches:
                place, weight = (pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False) for c in ("places", "weights"))
                donor = pc.list_parent_indices(batch.column("places")).to_numpy()
                total = batch.column("total").to_numpy(zero_copy_only=False)
                for k in range(values.shape[1]):
                    score = np.bincount(donor, weight * values[place, k], len(total))
                    if fixed:
                        score = score + batch.column(fixed[k]).to_numpy(zero_copy_only=False)
                    out[:, k] += np.bincount(place, weight * (score / total)[donor], len(values))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out)))] + [pa.array(c.copy()) for c in out.T], names)

        sums = self.donors.mapInArrow(multiply, ", ".join(["place long", *[f"{c} double" for c in names[1:]]]))
        found = np.zeros_like(values)
        for row in sums.groupBy("place").agg(*[F.sum(c).alias(c) for c in names[1:]]).collect():
            found[row.place] = row[1:]
        return found


def _solve(shares: _Shares, weight: np.ndarray, known: np.ndarray, used: np.ndarray, relative_error: float) -> np.ndarray:
    """Scores x with ``weight * x - spread(x) = known``, for committees that both parties reach.

    A second column is solved along with them: v for the right-hand side ``weight``. As the
    system has no positive entries off its diagonal, residuals r of the scores bound their
    errors by ``v * max(|r| / (weight * v - spread(v)))`` wherever the divisor is positive.
    """
    goal = np.where(used[:, None], np.stack([known, weight], axis=1), 0)
    scale = np.where(weight > 0, weight, 1)[:, None]
    x, rest = np.zeros_like(goal), goal.copy()
    step = rest / scale
    size = (rest * step).sum(axis=0)
    for _ in range(MAX_STEPS):
        image = (weight[:, None] * step - shares.spread(step)) * used[:, None]
        along = size / np.maximum((step * image).sum(axis=0), 1e-300)
        x, rest = x + along * step, rest - along * image
        times, slack = x[:, 1], (goal - rest)[:, 1]
        if (slack[used] > 0).all() and (times[used] > 0).all():
            bound = times * (np.abs(rest[:, 0])[used] / slack[used]).max()
            if (bound[used] <= relative_error * x[used, 0]).all():
                return x[:, 0]
        ahead = rest / scale
        new_size = (rest * ahead).sum(axis=0)
        step, size = ahead + step * (new_size / np.maximum(size, 1e-300)), new_size
    raise RuntimeError(f"party scores did not reach a relative error of {relative_error} in {MAX_STEPS} steps")


def lean_scores(gifts: DataFrame, committees: DataFrame, relative_error: float = 2e-4) -> DataFrame:
    """``(kind, id, score)`` of every donor and recipient with gifts that sum to more than zero.

    Scores are NULL where no chain of gifts leads to a committee of either party, and exactly
    0 or 1 where all chains lead to one of them.
    """
    weight = F.sum("transaction_amt").cast("double")
    pairs = gifts.where(F.col("donor_key").isNotNull()).groupBy("donor_key", "recipient_id").agg(weight.alias("weight"))
    pairs = pairs.where("weight > 0").join(F.broadcast(party_scores(committees)), "recipient_id", "left").checkpoint()
    free = pairs.where("fixed IS NULL").groupBy("recipient_id").agg(F.sum("weight").alias("weight")).orderBy("recipient_id").collect()
    scores = np.zeros(0)
    if free:
        names, weight = [r.recipient_id for r in free], np.array([r.weight for r in free])
        places = gifts.sparkSession.createDataFrame(list(zip(names, range(len(names)), strict=True)), "recipient_id string, place long")
        shares = _Shares(pairs, places)
        reached = np.zeros((len(free), 2))
        while True:
            more = (shares.spread(reached, ("first", "second")) > 0).astype(float)
            if (more == reached).all():
                break
            reached = more
        first, second = reached.T > 0
        scores = np.where(second, np.where(first, 0.5, 1.0), np.where(first, 0.0, np.nan))
        if (first & second).any():
            known = shares.spread(np.zeros((len(free), 1)), ("second",))[:, 0]
            scores[first & second] = _solve(shares, weight, known, first & second, relative_error)[first & second]
    solved = [(r.recipient_id, None if np.isnan(s) else float(s)) for r, s in zip(free, scores, strict=True)]
    solved = gifts.sparkSession.createDataFrame(solved, "recipient_id string, solved double")
    scored = pairs.join(F.broadcast(solved), "recipient_id", "left").withColumn("score", F.coalesce("fixed", "solved"))
    donors = scored.groupBy(F.lit("donor").alias("kind"), F.col("donor_key").alias("id")).agg(
        (F.sum(F.col("weight") * F.col("score")) / F.sum("weight")).alias("score")
    )
    recipients = scored.groupBy(F.lit("committee").alias("kind"), F.col("recipient_id").alias("id")).agg(F.max("score").alias("score"))
    return donors.unionByName(recipients)
