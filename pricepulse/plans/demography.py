"""Demography of the price cities: residents, ages and gender shares.

Scale notes.  ``users`` is the large table and one location may hold a
large share of it.  Profiles are attached to cities by joining ``users``
against a location map built from the fixed city catalogue and crosswalk;
that map is broadcast after a size check, so ``users`` is never shuffled
for the join and the hot location costs nothing extra.  The per-city
measures are then partial aggregates.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepulse import AS_OF_DAY
from pricepulse.functions import age_days, age_years, birth_day, mean_age_years, share
from pricepulse.operators import bounded_broadcast


def user_ages(users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Birth date and whole-year age on the report date of every profile row."""
    return users.select("user_id", birth_day("birth_date").alias("birth_day"),
                        age_years("birth_date", as_of_day).alias("age_years"))


def location_map(city_ids: DataFrame | None, cities: DataFrame, city_bridge: DataFrame) -> DataFrame:
    """(city, rs_city_id, ok_city_id) for the given price-city ids, or for all of them.

    Every catalogue row with a matching id and every crosswalk row with that
    id take part, so repeated rows repeat the pairs.
    """
    named = cities.where(F.col("city_id").isNotNull())
    if city_ids is not None:
        named = named.join(city_ids.select(F.col("rs_city_id").alias("city_id")), "city_id", "left_semi")
    return (named.join(city_bridge, named["city_id"] == city_bridge["rs_city_id"], "inner")
            .select("city", "rs_city_id", "ok_city_id"))


_full_maps: "weakref.WeakKeyDictionary[DataFrame, weakref.WeakKeyDictionary]" = weakref.WeakKeyDictionary()


def full_location_map(cities: DataFrame, city_bridge: DataFrame) -> DataFrame:
    """:func:`location_map` of every city, one object per (cities, city_bridge) pair."""
    per_bridge = _full_maps.setdefault(cities, weakref.WeakKeyDictionary())
    if city_bridge not in per_bridge:
        per_bridge[city_bridge] = location_map(None, cities, city_bridge)
    return per_bridge[city_bridge]


def residents(locations: DataFrame, users: DataFrame, cities: DataFrame,
              city_bridge: DataFrame) -> DataFrame:
    """Attach every profile row to each located city of its location.

    ``locations`` is a subset of :func:`location_map` over all cities; the
    size of the full map (fixed tables only) is the broadcast bound.
    """
    small = bounded_broadcast(locations, bound=full_location_map(cities, city_bridge))
    return (users.join(small, users["id_location"] == small["ok_city_id"], "inner")
            .select("city", "rs_city_id", "ok_city_id", "user_id", "birth_date", "gender"))


def city_residents(qualifying: DataFrame, cities: DataFrame, city_bridge: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Every profile living in one of the ``qualifying`` price-city ids."""
    return residents(location_map(qualifying, cities, city_bridge), users, cities, city_bridge)


def demography_measures(rows: DataFrame, by: list[str], as_of_day: int = AS_OF_DAY,
                        with_row_count: bool = False) -> DataFrame:
    """User count, mean age and gender counts and shares per group of ``rows``.

    ``user_cnt`` counts rows with a known gender (any code); the mean age
    covers every row with a birth date; shares are of ``user_cnt``.  With
    ``with_row_count`` a ``user_rows`` column counts every row of the group.
    """
    extra = [F.count(F.lit(1)).alias("user_rows")] if with_row_count else []
    counts = rows.groupBy(*by).agg(
        *extra,
        F.count("gender").alias("user_cnt"),
        mean_age_years("birth_date", as_of_day).alias("age_avg"),
        F.count_if(F.col("gender") == 1).alias("men_cnt"),
        F.count_if(F.col("gender") == 2).alias("women_cnt"))
    return counts.select(*by, *(["user_rows"] if with_row_count else []),
                         "user_cnt", "age_avg", "men_cnt", "women_cnt",
                         share("men_cnt", "user_cnt").alias("men_share"),
                         share("women_cnt", "user_cnt").alias("women_share"))


def city_demographics(qualifying: DataFrame, cities: DataFrame, city_bridge: DataFrame,
                      users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Second report: the demography of each city name among the qualifying ids.

    ``qualifying`` holds distinct ``rs_city_id`` values (see
    :func:`pricepulse.plans.prices.above_mean_cities`).  Same-name ids merge.
    """
    rows = city_residents(qualifying, cities, city_bridge, users)
    return demography_measures(rows, ["city"], as_of_day)


def city_demographics_all(cities: DataFrame, city_bridge: DataFrame, users: DataFrame,
                          as_of_day: int = AS_OF_DAY) -> DataFrame:
    """The demography of every catalogue city reachable through the crosswalk."""
    rows = residents(full_location_map(cities, city_bridge), users, cities, city_bridge)
    return demography_measures(rows, ["city"], as_of_day)


def _all_residents(cities: DataFrame, city_bridge: DataFrame, users: DataFrame) -> DataFrame:
    return residents(full_location_map(cities, city_bridge), users, cities, city_bridge)


def age_histogram_by_city(cities: DataFrame, city_bridge: DataFrame, users: DataFrame,
                          as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Resident profiles per whole-year age per catalogue city name."""
    rows = _all_residents(cities, city_bridge, users)
    return (rows.select("city", age_years("birth_date", as_of_day).alias("age_years"))
            .groupBy("city", "age_years").agg(F.count(F.lit(1)).alias("residents")))


def approx_median_age_by_city(cities: DataFrame, city_bridge: DataFrame, users: DataFrame,
                              as_of_day: int = AS_OF_DAY, accuracy: int = 10_000) -> DataFrame:
    """Approximate median age in days per city name, from mergeable quantile sketches."""
    rows = (_all_residents(cities, city_bridge, users)
            .select("city", age_days("birth_date", as_of_day).alias("age_days"))
            .where(F.col("age_days").isNotNull()))
    return rows.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age_days", 0.5, accuracy).alias("median_age_days"))


def approx_distinct_users_by_city(cities: DataFrame, city_bridge: DataFrame, users: DataFrame,
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct profiles per city name."""
    rows = _all_residents(cities, city_bridge, users)
    return rows.groupBy("city").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def demographics_by_login_region(users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """The demography measures of all profile rows per login region."""
    return demography_measures(users, ["login_region"], as_of_day, with_row_count=True)


def _epoch_day(millis: Column) -> Column:
    # Floor division in whole days, so the UTC day never depends on the session time zone.
    return ((millis - F.pmod(millis, F.lit(86_400_000))) / F.lit(86_400_000)).cast("int")


def first_registrations(users: DataFrame) -> DataFrame:
    """Each distinct user id with its earliest non-null registration time (epoch ms)."""
    return (users.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull())
            .groupBy("user_id").agg(F.min("create_date").alias("create_date")))


def registrations_by_month(users: DataFrame, as_of_day: int = AS_OF_DAY) -> DataFrame:
    """Distinct profiles registered per UTC calendar month, flagging months after the report date."""
    first = first_registrations(users)
    month = F.trunc(F.date_from_unix_date(_epoch_day(F.col("create_date"))), "month")
    as_of_month = F.trunc(F.date_from_unix_date(F.lit(as_of_day)), "month")
    return (first.select(month.alias("month"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("registrations"))
            .select("month", (F.col("month") > as_of_month).alias("after_as_of"), "registrations"))


def cities_without_residents(cities: DataFrame, city_bridge: DataFrame, users: DataFrame) -> DataFrame:
    """Catalogue city ids that reach no profile, with the reason."""
    ids = (cities.where(F.col("city_id").isNotNull())
           .groupBy("city_id").agg(F.min("city").alias("city")))
    # Any crosswalk row naming the city counts as a location, even one whose
    # location id is null (that row then reaches no profile: 'no_users').
    located = (city_bridge.where(F.col("rs_city_id").isNotNull())
               .select(F.col("rs_city_id").alias("city_id")).distinct()
               .withColumn("has_location", F.lit(True)))
    bridged = city_bridge.where(F.col("rs_city_id").isNotNull() & F.col("ok_city_id").isNotNull())
    bridge_ids = bounded_broadcast(bridged.select("ok_city_id").distinct(), bound=city_bridge)
    # Stream the profiles against the broadcast crosswalk ids; only the
    # distinct hit locations (bounded by the crosswalk) are shuffled.
    hit = (users.join(bridge_ids, users["id_location"] == bridge_ids["ok_city_id"], "inner")
           .select("ok_city_id").distinct())
    inhabited = (bridged.join(hit, "ok_city_id", "inner")
                 .select(F.col("rs_city_id").alias("city_id")).distinct()
                 .withColumn("has_users", F.lit(True)))
    reason = (F.when(F.col("has_location").isNull(), F.lit("no_location"))
              .when(F.col("has_users").isNull(), F.lit("no_users")))
    return (ids.join(located, "city_id", "left").join(inhabited, "city_id", "left")
            .select("city_id", "city", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unmatched_user_locations(users: DataFrame, city_bridge: DataFrame) -> DataFrame:
    """Profile locations missing from the crosswalk, with rows and distinct users stranded."""
    bridge_ids = city_bridge.where(F.col("ok_city_id").isNotNull()).select("ok_city_id").distinct()
    bridge_ids = bounded_broadcast(bridge_ids, bound=city_bridge)
    return (users.where(F.col("id_location").isNotNull())
            .join(bridge_ids, users["id_location"] == bridge_ids["ok_city_id"], "left_anti")
            .groupBy("id_location")
            .agg(F.count(F.lit(1)).alias("user_rows"), F.count_distinct("user_id").alias("distinct_users")))


def frequent_user_locations(users: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all located profile rows, in bounded memory.

    A frequent-items sketch (``freqItems``, bounded counters per task) with
    support ``min_share / 2`` yields at most ``2 / min_share`` candidates that
    include every location above the share; only those candidates are then
    counted exactly, through a broadcast join, and compared with the exact
    total.  No per-location state is kept for the other locations.
    """
    located = users.where(F.col("id_location").isNotNull()).select("id_location")
    sketch = located.freqItems(["id_location"], support=min_share / 2)
    candidates = F.broadcast(sketch.select(F.explode("id_location_freqItems").alias("id_location")))
    counts = (located.join(candidates, "id_location", "left_semi")
              .groupBy("id_location").agg(F.count(F.lit(1)).alias("approx_rows")))
    total = located.agg(F.count(F.lit(1))).scalar()
    return (counts.withColumn("total_rows", total)
            .where(F.col("approx_rows") >= F.lit(min_share) * F.col("total_rows"))
            .select("id_location", "approx_rows", "total_rows",
                    (F.col("approx_rows") / F.col("total_rows")).alias("share")))


def location_fanout(city_bridge: DataFrame) -> DataFrame:
    """Locations that the crosswalk maps to two or more price cities."""
    return (city_bridge.where(F.col("ok_city_id").isNotNull())
            .groupBy("ok_city_id")
            .agg(F.sort_array(F.collect_set("rs_city_id")).alias("city_ids"),
                 F.count(F.lit(1)).alias("bridge_rows"))
            .where(F.size("city_ids") >= 2))
