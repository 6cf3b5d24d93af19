"""Signs of copied or invented interviews in a submission table.

An enumerator login can hold a large part of all submissions, so neither check groups a login's rows in one task or pairs them up.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from sondage.functions.sqltext import ident
from sondage.functions.text import marked_text

EARTH_RADIUS_KM = 6371


def _dealt_sets(n: int, at_least: int) -> dict[int, list[int]]:
    """All sets of ``at_least`` or more of ``n`` answers, dealt among few smaller sets that they contain.

    A set is a number with a bit for each answer. For 5 of 8 answers, 14 sets of 4 take the 93 larger ones.
    """
    of_size = lambda k: [sum(1 << i for i in s) for s in combinations(range(n), k)]
    wanted, dealt = set(of_size(at_least)), {}
    while wanted:
        key = max(of_size(max(at_least - 1, 1)), key=lambda k: sum(s & k == k for s in wanted))
        dealt[key] = sorted(s for s in wanted if s & key == key)
        wanted -= set(dealt[key])
    for s in (s for k in range(at_least + 1, n + 1) for s in of_size(k)):
        min((sets for key, sets in dealt.items() if s & key == key), key=len).append(s)
    return dealt


def similar_interviews(submissions: DataFrame, answers: list[str], within: list[str], at_least: int) -> DataFrame:
    """Rows that share ``at_least`` of their ``answers`` with another row of the same ``within`` columns.

    Adds ``n_alike``, the number of such other rows, and ``max_equal``, the most answers shared with one of them. A missing
    answer (NULL, NaN) equals nothing. Rows with a NULL in ``within`` are left out.

    Rows are counted, not paired. Equal rows are one profile. Every set of at least ``at_least`` answers of a profile is counted
    under its values, and inclusion and exclusion turns these counts into the number of rows that share enough answers: a row that
    shares k answers is in the counts of all sets within those k. The work is linear in the number of profiles, however many
    a login has. The number of sets grows quickly with ``answers`` (93 for 5 of 8), so a profile is not shuffled once for each: it goes
    to where a few smaller sets of its answers are gathered, and is counted there under all larger sets that contain them.
    Answers travel as 64-bit hashes.
    """
    if not 1 <= at_least <= len(answers):
        raise ValueError(f"at_least must lie between 1 and {len(answers)}")
    types = {f.name: f.dataType for f in submissions.schema.fields}
    text = {c: marked_text(F.col(ident(c)), types[c]) for c in (*within, *answers)}
    for a in answers:
        if isinstance(types[a], (DoubleType, FloatType)):
            text[a] = F.when(~F.isnan(F.col(ident(a))), text[a])
    group = F.concat(*[text[c] for c in within])
    given = [F.concat(F.lit(f"{k}="), text[a]) for k, a in enumerate(answers)]
    rows = submissions.where(group.isNotNull()).withColumn("_profile", F.unhex(F.md5(F.concat_ws("|", group, *given))))
    hashes = {f"_answer{k}": F.when(g.isNotNull(), F.xxhash64(g)) for k, g in enumerate(given)}
    profiles = rows.select("_profile", F.xxhash64(group).alias("_group"), *[h.alias(c) for c, h in hashes.items()])
    profiles = profiles.groupBy(*profiles.columns).agg(F.count("*").alias("_rows"))

    dealt = _dealt_sets(len(answers), at_least)
    bits = {c: 1 << k for k, c in enumerate(hashes)}
    among = lambda chosen: [F.when(F.col(chosen).bitwiseAND(bit) != 0, F.col(c)) for c, bit in bits.items()]
    present = sum((F.when(F.col(c).isNotNull(), bit).otherwise(0) for c, bit in bits.items()), F.lit(0))
    keyed = profiles.withColumn("_present", present).withColumn("_key", F.explode(F.lit(list(dealt)))).where("_key & _present = _key")
    # what a key holds is in its digest, so only the other answers travel beside it
    others = [F.when(F.col("_key").bitwiseAND(bit) == 0, F.col(c)).alias(c) for c, bit in bits.items()]
    gathered = keyed.select(
        "_profile", "_rows", "_present", "_key", F.unhex(F.md5(F.concat_ws("|", "_group", "_key", *among("_key")))).alias("_gathered"), *others
    ).repartition("_gathered")
    company = gathered.withColumn("_all", F.sum("_rows").over(Window.partitionBy("_gathered"))).where("_all > 1")
    sets = F.element_at(F.create_map(*[F.lit(x) for pair in dealt.items() for x in pair]), F.col("_key"))
    shared = company.withColumn("_set", F.explode(sets)).where("_set & _present = _set").select(
        "_profile", "_rows", F.bit_count("_set").alias("_size"), "_gathered", F.xxhash64("_set", *among("_set")).alias("_values")
    )
    common = shared.withColumn("_all", F.sum("_rows").over(Window.partitionBy("_gathered", "_values"))).where("_all > 1")
    weight = F.element_at(F.array(*[F.lit((-1) ** (k - at_least) * comb(k - 1, at_least - 1)) for k in range(at_least, len(answers) + 1)]), F.col("_size") - F.lit(at_least - 1))
    alike = common.groupBy("_profile").agg(F.sum(weight * (F.col("_all") - 1)).cast("long").alias("n_alike"), F.max("_size").alias("max_equal"))
    return rows.join(alike, "_profile").drop("_profile")


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two ``(latitude, longitude)`` structs in degrees; exactly 0 for one place."""
    half = lambda x: F.pow(F.sin(F.radians(x) / 2), 2)
    east = b["longitude"] - a["longitude"]
    east = F.when(F.abs(east) == 360, F.lit(0.0)).otherwise(east)
    chord = half(b["latitude"] - a["latitude"]) + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half(east)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_journeys(submissions: DataFrame, max_kmh: float) -> DataFrame:
    """Consecutive submissions under one ``created_by`` that need more than ``max_kmh``, or lie apart at the same time.

    Order is by ``created_at``, then ``id``; rows that lack a login, time or coordinate (NULL, NaN) are skipped. Rows are ordered
    within a login's hour only. Journeys from one hour to the next one with rows come from each hour's first and last row.
    """
    set_ = lambda c: F.col(c).isNotNull() & ~F.isnan(c)
    spots = submissions.where(F.col("created_by").isNotNull() & F.col("created_at").isNotNull() & set_("latitude") & set_("longitude")).select(
        "created_by", F.expr("timestampdiff(HOUR, timestamp_ntz'1970-01-01 00:00:00', created_at)").alias("hour"),
        F.struct("created_at", "id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")).alias("spot"),
    )
    in_hour = Window.partitionBy("created_by", "hour").orderBy("spot")
    near = spots.select("created_by", F.lag("spot").over(in_hour).alias("previous"), "spot")
    hours = spots.groupBy("created_by", "hour").agg(F.min("spot").alias("first"), F.max("spot").alias("last"))
    across = Window.partitionBy("created_by").orderBy("hour")
    far = hours.select("created_by", F.lag("last").over(across).alias("previous"), F.col("first").alias("spot"))
    previous, spot = F.col("previous"), F.col("spot")
    journeys = near.unionByName(far).where("previous is not null").select(
        "created_by", spot["id"].alias("id"), previous["id"].alias("previous_id"), distance_km(previous, spot).alias("distance_km"),
        (F.expr("timestampdiff(MICROSECOND, previous.created_at, spot.created_at)") / 60e6).alias("minutes"),
    )
    journeys = journeys.withColumn("speed_kmh", F.try_divide(F.col("distance_km"), F.col("minutes") / 60))
    return journeys.where((F.col("speed_kmh") > max_kmh) | ((F.col("minutes") == 0) & (F.col("distance_km") > 0)))
