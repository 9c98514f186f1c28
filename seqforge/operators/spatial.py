"""Station neighbourhoods: nearest stations, 25 km components, gap filling.

No job compares all pairs of stations.  Stations are placed on a grid of
cubes over their 3-D positions on the sphere (cube side ``D`` km) and only
stations in the 27 cubes around a station are candidates.  Any station
outside that block is more than ``D`` km away (chord, hence great-circle), so:

* every pair within ``D`` km is found in one pass (components use D = 25);
* a station's k nearest are final once the k-th candidate is within ``D``;
  stations still short of that are retried on a coarser grid, ending with one
  wide enough to hold the whole sphere, so the answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqforge.context import materialize

EARTH_RADIUS_KM = 6371.0088
# Cube sides (km) tried in turn for nearest-neighbour search; the last one
# exceeds the sphere's diameter, so the search always completes.
SEARCH_LEVELS_KM = (50.0, 200.0, 800.0, 3200.0, 13000.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _with_position(stations: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    r = F.lit(EARTH_RADIUS_KM)
    return stations.select("id", "latitude", "longitude",
                           (r * F.cos(lat) * F.cos(lon)).alias("_x"),
                           (r * F.cos(lat) * F.sin(lon)).alias("_y"),
                           (r * F.sin(lat)).alias("_z"))


def _cube(side: float) -> Column:
    return F.array(*[F.floor(F.col(c) / side).cast("long") for c in ("_x", "_y", "_z")])


_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def candidate_pairs(targets: DataFrame, points: DataFrame, side: float) -> DataFrame:
    """Pairs (target, other point) whose cubes of side ``side`` touch.

    Each target is repeated for its 27 surrounding cubes and equi-joined to
    the points in those cubes; the pair count follows local station density,
    not the square of the table.
    """
    offsets = F.array(*[F.array(*[F.lit(v) for v in o]) for o in _OFFSETS])
    near = targets.select(F.col("id"), F.col("latitude"), F.col("longitude"),
                          F.explode(F.transform(offsets, lambda o: F.zip_with(
                              _cube(side), o, lambda a, b: a + b))).alias("_cell"))
    located = points.select(F.col("id").alias("neighbor_id"), F.col("latitude").alias("_lat2"),
                            F.col("longitude").alias("_lon2"), _cube(side).alias("_cell"))
    pairs = near.join(located, "_cell", "inner").where(F.col("id") != F.col("neighbor_id"))
    return pairs.withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"),
                                                        F.col("_lat2"), F.col("_lon2")))


def _sites(stations: DataFrame) -> DataFrame:
    """Stations with their site (distinct coordinates), rank by id in the site and site size."""
    w = Window.partitionBy("latitude", "longitude")
    return stations.select(
        "id", "latitude", "longitude",
        F.row_number().over(w.orderBy("id")).alias("_site_rank"),
        F.count(F.lit(1)).over(w).alias("_site_size"),
        F.min("id").over(w).alias("_site"))


def nearest_stations(stations: DataFrame, k: int = 5,
                     levels: Sequence[float] = SEARCH_LEVELS_KM) -> DataFrame:
    """Each station's ``k`` nearest other stations (ties by neighbour id), exact.

    Stations at identical coordinates form a site.  Neighbours at distance 0
    come from the site's own ``k + 1`` smallest ids, so a crowded site costs
    ``k`` rows per station, not all pairs.  The grid search then runs between
    sites, each offering only its ``k`` smallest ids, since no more of one
    site can ever be among a station's ``k`` nearest.
    """
    members = materialize(_sites(stations.select("id", "latitude", "longitude")), "site-members")
    # Co-located neighbours: the k+1 smallest ids of the site, minus the station itself.
    heads = members.where(F.col("_site_rank") <= k + 1).select(
        F.col("_site"), F.col("id").alias("neighbor_id"))
    co_located = (members.select("id", "_site").join(heads, "_site")
                  .where(F.col("id") != F.col("neighbor_id"))
                  .select("id", "neighbor_id", F.lit(0.0).alias("distance_km")))
    # Sites and the ids each offers to other sites.
    sites = members.where(F.col("_site_rank") == 1).select(
        F.col("_site").alias("id"), "latitude", "longitude", "_site_size")
    offered = _with_position(members.where(F.col("_site_rank") <= k).select(
        F.col("id"), "latitude", "longitude"))
    points = materialize(_with_position(sites.select("id", "latitude", "longitude"))
                         .join(sites.select("id", "_site_size"), "id"), "site-points")
    # How many neighbours each site still needs from other sites.
    pending = points.withColumn("_need", F.greatest(F.lit(k) - (F.col("_site_size") - 1), F.lit(0)))
    pending = pending.where(F.col("_need") > 0)
    found: list[DataFrame] = []
    for i, side in enumerate(levels):
        last = i == len(levels) - 1
        pairs = candidate_pairs(pending, offered, side).where(
            (F.col("latitude") != F.col("_lat2")) | (F.col("longitude") != F.col("_lon2")))
        pairs = pairs.join(pending.select("id", "_need"), "id")
        w = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
        ranked = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_need"))
        if not last:
            # Final when the needed candidates exist and the last lies inside the proven radius.
            done_ids = (ranked.groupBy("id", "_need")
                        .agg(F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_far"))
                        .where((F.col("_n") == F.col("_need")) & (F.col("_far") <= side))
                        .select("id"))
            ranked = ranked.join(done_ids, "id", "left_semi")
        result = materialize(ranked.select(F.col("id").alias("_site"), "neighbor_id", "distance_km"),
                             "nearest-found")
        found.append(result)
        if last:
            break
        pending = materialize(pending.join(result.select(F.col("_site").alias("id")).distinct(),
                                           "id", "left_anti"), "nearest-pending")
        if pending.limit(1).count() == 0:
            break
    remote = found[0]
    for part in found[1:]:
        remote = remote.unionByName(part)
    # Every station of a site shares the site's remote candidates.
    spread = members.select("id", "_site").join(remote, "_site").drop("_site")
    candidates = co_located.unionByName(spread)
    w = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int"), "neighbor_id", "distance_km")


def neighbor_edges(stations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Undirected edges (``src < dst``) between sites at most ``max_km`` apart.

    Inputs are one row per site (distinct coordinates); stations sharing a
    site are linked through it, so co-located stations never form pairs.
    """
    points = _with_position(stations)
    pairs = candidate_pairs(points, points, max_km)
    return (pairs.where((F.col("distance_km") <= max_km) & (F.col("id") < F.col("neighbor_id")))
            .select(F.col("id").alias("src"), F.col("neighbor_id").alias("dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of every node's component, by label propagation.

    Each round lowers every node's label to the smallest label among its
    neighbours and then to the label of its label (pointer jumping), so long
    chains collapse in logarithmically many rounds.  Labels are written to the
    shared workspace every round to keep the plan short.  It ends when no
    label changes, which takes at most one round per node.
    """
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both, "component-edges")
    labels = materialize(nodes.select("id", F.col("id").alias("label")), "component-labels")
    while True:
        incoming = (both.join(labels.withColumnRenamed("id", "src"), "src", "inner")
                    .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("_in")))
        lowered = labels.join(incoming, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_in"), F.col("label"))).alias("label"))
        jumped = lowered.alias("a").join(
            lowered.select(F.col("id").alias("_lid"), F.col("label").alias("_ll")),
            F.col("a.label") == F.col("_lid"), "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("_ll"), F.col("label"))).alias("label"))
        jumped = materialize(jumped, "component-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "id") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def station_neighbor_components(stations: DataFrame, max_km: float = 25.0) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within ``max_km``.

    Components are found on the graph of sites (distinct coordinates), each
    named by its smallest station id; a site's stations all join its
    component.
    """
    members = materialize(_sites(stations.select("id", "latitude", "longitude")), "site-members")
    sites = members.where(F.col("_site_rank") == 1).select(
        F.col("_site").alias("id"), "latitude", "longitude")
    labels = connected_components(sites.select("id"), neighbor_edges(sites, max_km))
    # A site is named by its smallest id, so component labels are smallest station ids.
    joined = members.select("id", "_site").join(
        labels.select(F.col("id").alias("_site"), "label"), "_site")
    sizes = joined.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return joined.join(sizes, "label").select("id", F.col("label").alias("component"), "size")


def neighbor_gap_fill(good_tmax: DataFrame, neighbors: DataFrame, max_km: float = 250.0) -> DataFrame:
    """Estimates for days a station lacks a good TMAX reading, from its neighbours.

    The estimate is the station's calendar-month normal plus the
    inverse-distance-weighted mean of its neighbours' same-day anomalies
    (each against their own normal).  Only days inside the station's own
    record span, in months where it has a normal, are filled.
    """
    t = F.col("value") / F.lit(10)
    days = good_tmax.select("id", "date", t.alias("tmax"), F.month("date").alias("month"))
    normals = days.groupBy("id", "month").agg(F.avg("tmax").alias("normal"))
    anomalies = days.join(normals, ["id", "month"]).select(
        F.col("id").alias("neighbor_id"), "date", (F.col("tmax") - F.col("normal")).alias("anomaly"))
    links = neighbors.where(F.col("distance_km") <= max_km).select(
        "id", "neighbor_id", F.greatest(F.col("distance_km"), F.lit(1.0)).alias("_d"))
    spans = days.groupBy("id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    candidates = anomalies.join(links, "neighbor_id").join(spans, "id") \
        .where(F.col("date").between(F.col("_first"), F.col("_last")))
    missing = candidates.join(days.select("id", "date"), ["id", "date"], "left_anti")
    weight = F.lit(1.0) / F.col("_d")
    per_day = (missing.groupBy("id", "date")
               .agg((F.sum(F.col("anomaly") * weight) / F.sum(weight)).alias("_anom"),
                    F.count(F.lit(1)).alias("neighbors"),
                    F.avg("_d").alias("mean_distance_km")))
    with_normal = per_day.withColumn("month", F.month("date")).join(normals, ["id", "month"])
    return with_normal.select("id", "date", (F.col("normal") + F.col("_anom")).alias("estimate"),
                              "neighbors", "mean_distance_km")
