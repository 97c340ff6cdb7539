"""Proportional allocation: capped weighted shares and Sainte-Laguë integer apportionment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.operators.ordering import with_row_number


def capped_share(
    parties: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Allocate `total` among parties by `weight`, redistributing any excess over `cap` by weight.

    Uses water-filling: each iteration raises the allocation per unit of weight, until no more
    parties exceed their cap. If every party is capped, the remainder is left unallocated.
    """
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * rate > cap
        num_capped, capped_total, uncapped_weight = parties.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return F.least(weight * rate, cap).cast("double")
        rate = max(rate, (total - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def sainte_lague(parties: DataFrame, house_sizes: Sequence[int]) -> DataFrame:
    """Apportion `seats` to each `party` with positive `votes`, for each total in `house_sizes`.

    `house` is the zero-based index into `house_sizes`. Seats go to the highest quotients of votes
    divided by 1, 3, 5 and so on, with ties broken by party order. The result is house-monotone:
    increasing the house size never reduces a party's seats.

    Not all quotients are generated. Rounding changes each party's allocation by at most half a
    seat, so its quotas at the house size minus and plus half the number of parties give lower and
    upper bounds on its seats. Only the few quotients between those bounds are ranked.
    """
    votes = F.col("votes")
    house_size = F.col("house_size")
    min_seats = F.col("safe")
    eligible = parties.filter(votes > 0).select("party", "votes")
    num_parties, total_votes = eligible.agg(F.count("*"), F.sum(votes)).first()
    vote_share = votes / (total_votes or 1)
    allocations = eligible.select(
        "*", F.posexplode(F.lit(list(house_sizes))).alias("house", "house_size")
    )
    lower_bound = F.floor((house_size - num_parties / 2) * vote_share - 0.5)
    allocations = allocations.withColumn("safe", F.greatest(F.lit(0), lower_bound))
    # One row per house, so this is small enough to broadcast.
    remaining_seats = allocations.groupBy("house").agg(
        (F.max(house_size) - F.sum(min_seats)).alias("contested")
    )
    upper_bound = F.ceil((house_size + num_parties / 2) * vote_share)
    quotients = allocations.select(
        "house",
        "party",
        "votes",
        "safe",
        F.explode(F.sequence(min_seats, upper_bound)).alias("held"),
    ).withColumn("lowness", -votes / (2 * F.col("held") + 1))
    return (
        with_row_number(quotients, ["house"], ["lowness", "party", "held"], "place")
        .join(F.broadcast(remaining_seats), "house")
        .groupBy("party", "house")
        .agg(
            (F.max(min_seats) + F.count_if(F.col("place") < F.col("contested"))).alias(
                "seats"
            )
        )
    )
