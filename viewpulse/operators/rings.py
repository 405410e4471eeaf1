"""Groups of client addresses that belong together: rings of bots and visitors with several addresses.

Both are the connected parts of a graph. Addresses are numbered first, so that the
graph's links are pairs of whole numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.workspace import stored

#: Bands of minimum hashes and the hashes in each: sets that share 0.8 of their items agree in a band with chance 0.998.
BANDS, BAND_HASHES = 16, 5
MIN_ITEMS, MIN_SHARED = 10, 0.8


def connected(links: DataFrame) -> DataFrame:
    """The least number that each number is connected to, as (id, root), from links (a, b).

    Every round, each number takes over the least root among itself and its
    neighbours, and then the root of that root, so that long chains shrink fast.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).select(F.col("a").alias("id"), "root"), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near")))
        lower = roots.join(near, roots["id"] == near["a"]).select("id", F.least("root", "near").alias("root"), F.col("root").alias("was"))
        lower = stored(lower, "roots")
        jump = lower.select(F.col("id").alias("root"), F.col("root").alias("next"))
        changed = lower.where("root < was").limit(1).count()
        roots = stored(lower.join(jump, "root").select("id", F.col("next").alias("root")), "roots")
        if not changed:
            return roots


def items_by_address(views: DataFrame) -> DataFrame:
    """The different items of each address, gathered by address.

    Hashes made from a part of an address's items take far more room in a shuffle
    than the items themselves, so the items are gathered before they are hashed.
    """
    return (views.where(F.col("user_ip").isNotNull() & F.col("item_id").isNotNull()).select("user_ip", "item_id").distinct()
            .repartition("user_ip"))


def bot_rings(views: DataFrame, min_items: int = MIN_ITEMS, min_shared: float = MIN_SHARED) -> DataFrame:
    """Addresses that view nearly the same items, grouped into rings of two or more.

    Two addresses are linked if at least ``min_shared`` of all the items that one or
    both viewed are common to both; links chain. Addresses with fewer than
    ``min_items`` items are left out. Candidates are sets that agree in a band of
    minimum hashes; in each band, every set is compared with the one of the least
    hash, and a link counts only if the items themselves confirm it. Addresses with
    equal items are compared once. Returns the address, its ring's least address
    and the ring's size.
    """
    items = items_by_address(views)
    least = [F.min(F.xxhash64(F.lit(i), "item_id")).alias(f"h{i}") for i in range(BANDS * BAND_HASHES)]
    digest = [F.sum(F.xxhash64(F.lit(s), "item_id").cast("decimal(38,0)")).alias(f"d{s}") for s in ("a", "b")]
    sets = items.groupBy("user_ip").agg(F.count(F.lit(1)).alias("n"), *digest, *least).where(F.col("n") >= min_items)
    bands = F.array(*[F.xxhash64(F.lit(b), *[f"h{b * BAND_HASHES + i}" for i in range(BAND_HASHES)]) for b in range(BANDS)])
    members = stored(sets.select("user_ip", "n", F.xxhash64("n", "da", "db").alias("id"), bands.alias("bands")), "item-sets")

    distinct = members.groupBy("id").agg(F.min("user_ip").alias("user_ip"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    banded = distinct.select("id", "n", "user_ip", F.explode("bands").alias("band"))
    centre = banded.groupBy("band").agg(F.min_by(F.struct("id", "n", "user_ip"), F.xxhash64("band", "id")).alias("c"))
    pairs = stored(banded.join(centre, "band").where("id != c.id").select(
        F.col("id").alias("a"), F.col("user_ip").alias("ip_a"), F.col("n").alias("n_a"),
        F.col("c.id").alias("b"), F.col("c.user_ip").alias("ip_b"), F.col("c.n").alias("n_b")).distinct(), "ring-candidates")
    shared = (pairs.join(items.withColumnRenamed("user_ip", "ip_a"), "ip_a").join(items.withColumnRenamed("user_ip", "ip_b"), ["ip_b", "item_id"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("both")))
    roots = connected(shared.where(F.col("both") / (F.col("n_a") + F.col("n_b") - F.col("both")) >= min_shared))
    placed = members.join(roots, "id", "left").select("user_ip", F.coalesce("root", "id").alias("root"))
    rings = placed.groupBy("root").agg(F.min("user_ip").alias("ring"), F.count(F.lit(1)).alias("ring_size")).where("ring_size > 1")
    return placed.join(rings, "root").select("user_ip", "ring", "ring_size")


def visitor_identities(views: DataFrame) -> DataFrame:
    """Each address with its visitor: all addresses that share devices, directly or through others.

    A visitor is named by its least address. The device ``NULL`` stands for none.
    Returns the address, the visitor, and the visitor's numbers of addresses and
    devices.
    """
    device = F.when(F.col("device_id") != "NULL", F.col("device_id"))
    seen = stored(views.where(F.col("user_ip").isNotNull()).select("user_ip", device.alias("device")).distinct(), "address-devices")
    numbered = stored(seen.select("user_ip").distinct().withColumn("id", F.monotonically_increasing_id()), "addresses")
    used = seen.where("device IS NOT NULL").join(numbered, "user_ip").select("device", "id")
    hubs = stored(used.groupBy("device").agg(F.min("id").alias("hub")), "device-hubs")
    roots = connected(used.join(hubs, "device").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    root_of = lambda df, key: df.join(roots.withColumnRenamed("id", key), key, "left").withColumn("root", F.coalesce("root", key))
    devices = root_of(hubs, "hub").groupBy("root").agg(F.count(F.lit(1)).alias("devices"))
    placed = root_of(numbered, "id")
    visitors = placed.groupBy("root").agg(F.min("user_ip").alias("visitor"), F.count(F.lit(1)).alias("addresses"))
    return (placed.join(visitors, "root").join(devices, "root", "left")
            .select("user_ip", "visitor", "addresses", F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))
