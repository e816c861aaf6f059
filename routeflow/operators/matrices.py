"""Trip matrices: fitting one to new trip ends, and sharing out what trips emit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import BROADCAST_MAX_ROWS, bounded_broadcast, stored
from .paths import countable_demand

RUN = ("scenario", "year", "version")


def trip_matrix(routes: DataFrame, runs: DataFrame, run: tuple) -> DataFrame:
    """Trips of one run per ``(time_period, o, d)``, over all its routes with a countable demand.

    ``runs`` gives each file's run (``scenario, year, version``) and time period.
    """
    named = [F.col(c) == v for c, v in zip(RUN, run)]
    files = runs.where(named[0] & named[1] & named[2]).select(F.col("file").alias("_file"), "time_period")
    used = routes.where(countable_demand()).join(bounded_broadcast(files), F.col("file") == F.col("_file"))
    return used.groupBy("time_period", "o", "d").agg(F.sum("abs_demand").alias("trips"))


def fit_matrix(base: DataFrame, forecast: DataFrame, rounds: int = 20) -> DataFrame:
    """Fit ``base`` to the trip ends of ``forecast``, keeping its pattern (matrices: time_period, o, d, trips).

    Each round scales every origin's cells to add up to the forecast total
    from there, and then every destination's cells to theirs. A total that the
    forecast lacks is 0; cells that add up to 0 stay 0. Returns each cell of the
    base matrix with ``base_trips`` and ``fitted_trips``.

    A fitted cell is always its base value times a factor of its origin and one
    of its destination. Only these factors change, a row for each zone and
    time period. They are stored after each round, and the cells themselves are
    only read. What belongs to zones is broadcast unless there are too many.
    """
    cells = stored(base.select("time_period", "o", "d", F.col("trips").alias("base_trips")), "base_matrix")
    ends = {end: stored(forecast.groupBy("time_period", end).agg(F.sum("trips").alias("total")), f"totals_{end}") for end in ("o", "d")}
    zones = max(rows.select("time_period", end).distinct().count() for end in ends for rows in (cells, ends[end]))
    placed = F.broadcast if zones <= BROADCAST_MAX_ROWS else (lambda rows: rows)

    def factors(trips: DataFrame, end: str) -> DataFrame:
        """What brings the cells of each zone to their total."""
        sums = trips.groupBy("time_period", end).agg(F.sum("trips").alias("trips"))
        scale = F.when(F.col("trips") > 0, F.coalesce("total", F.lit(0.0)) / F.col("trips")).otherwise(F.lit(0.0))
        return sums.join(placed(ends[end]), ["time_period", end], "left").select("time_period", end, scale.alias(f"_{end}"))

    by_destination = cells.select("time_period", "d").distinct().withColumn("_d", F.lit(1.0))
    for _ in range(rounds):
        weighted = cells.join(placed(by_destination), ["time_period", "d"])
        by_origin = factors(weighted.select("time_period", "o", (F.col("base_trips") * F.col("_d")).alias("trips")), "o")
        scaled = cells.join(placed(by_origin), ["time_period", "o"])
        by_destination = stored(factors(scaled.select("time_period", "d", (F.col("base_trips") * F.col("_o")).alias("trips")), "d"), "factors")
    fitted = scaled.join(placed(by_destination), ["time_period", "d"])
    return fitted.select("time_period", "o", "d", "base_trips", (F.col("base_trips") * F.col("_o") * F.col("_d")).alias("fitted_trips"))


def od_link_carbon(links: DataFrame, runs: DataFrame, base_rate: float = 0.2, load_rate: float = 0.001) -> DataFrame:
    """Carbon of the trips of each origin-destination pair, per run, time period and user class.

    ``links`` has ``file``. A trip emits ``base_rate + load_rate * load`` kg on
    a link, with the load of all user classes in the same run and time period.
    Links with a null ``b`` and demands that are not countable are left out.

    Traversals are first summed by pair and link. These sums are stored, since
    they are read twice: for the loads, which are broadcast where their checked
    size allows, and to be shared out.
    """
    period = (*RUN, "time_period")
    files = runs.select(F.col("file").alias("_file"), *period)
    used = links.where(F.col("b").isNotNull() & countable_demand()).join(bounded_broadcast(files), F.col("file") == F.col("_file"))
    by_pair = stored(used.groupBy(*period, "o", "d", "uc", "a", "b").agg(F.sum("abs_demand").alias("trips")), "pair_links")
    loads = by_pair.groupBy(*period, "a", "b").agg(F.sum("trips").alias("load"))
    rate = F.lit(base_rate) + F.lit(load_rate) * F.col("load")
    return by_pair.join(bounded_broadcast(loads), [*period, "a", "b"]).groupBy(*period, "o", "d", "uc").agg(
        F.sum(F.col("trips") * rate).alias("carbon_kg")
    )
