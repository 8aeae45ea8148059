"""Fixity audit of archive replicas with hash trees over ordered offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stored

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def _ranges(children: DataFrame, place: str, width: int) -> DataFrame:
    """One node per range of ``width`` places, hashing its children's places and digests."""
    ordered = F.sort_array(F.collect_list(F.concat_ws(":", F.col(place).cast("string"), "digest")))
    return (children.groupBy("archive", F.floor(F.col(place) / width).alias("range")).agg(ordered.alias("own"))
            .select("archive", "range", F.sha2(F.concat_ws(" ", "own"), 256).alias("digest")))


def hash_tree(records: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> list[DataFrame]:
    """Levels of each archive's tree, records first and roots last.

    Level 0 has a digest per record (archive, offset, digest), level 1 one per
    ``range_bytes`` of the archive, and each further level one per ``fan_out``
    ranges, up to one root per archive. Offsets place every node, so a damaged
    record changes only the branch above it.
    """
    payload = F.coalesce(F.sha2(F.col("record"), 256), F.lit("null"))
    levels = [stored(records.where("archive is not null and offset is not null").select(
        "archive", F.col("offset").cast("long").alias("offset"), payload.alias("digest")), "records")]
    levels.append(stored(_ranges(levels[0], "offset", range_bytes), "ranges"))
    last = levels[0].agg(F.max("offset")).first()[0] or 0
    span = last // range_bytes + 1
    while span > 1:
        levels.append(stored(_ranges(levels[-1], "range", fan_out), "ranges"))
        span = -(-span // fan_out)
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes that only one side has or whose digests differ."""
    return (left.withColumnRenamed("digest", "left_digest")
            .join(right.withColumnRenamed("digest", "right_digest"), keys, "full")
            .where(~F.col("left_digest").eqNullSafe(F.col("right_digest"))))


def audit_replicas(primary: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES,
                   fan_out: int = FAN_OUT) -> DataFrame:
    """Records in which two copies of the same archives differ.

    Both tables have ``archive``, ``offset`` (the record's place in the archive's
    index) and ``record`` (its bytes or text). Roots are compared first, then only
    the children of nodes that differ. Returns ``archive, offset, status,
    expected, found``: status is ``altered``, ``missing`` (not in the replica) or
    ``extra``, the others are SHA-256 digests. A null record differs from an empty
    one. Rows without archive or offset have no place and are left out; records
    repeated at one place are compared as one. Equal copies give no rows.
    """
    levels = [hash_tree(side, range_bytes, fan_out) for side in (primary, replica)]
    height = max(map(len, levels))
    for side in levels:  # a copy that ends earlier gets further roots up to the same height
        while len(side) < height:
            side.append(stored(_ranges(side[-1], "range", fan_out), "ranges"))
    differing = _differing(levels[0][-1], levels[1][-1], ["archive", "range"])
    for level in range(height - 2, 0, -1):
        branches = differing.select("archive", F.col("range").alias("parent"))
        differing = _differing(*[_below(side[level], branches, "range", fan_out) for side in levels],
                               ["archive", "range"])
    branches = differing.select("archive", F.col("range").alias("parent"))
    records = [_below(side[0], branches, "offset", range_bytes).groupBy("archive", "offset")
               .agg(F.concat_ws(" ", F.sort_array(F.collect_set("digest"))).alias("digest")) for side in levels]
    status = (F.when(F.col("right_digest").isNull(), "missing").when(F.col("left_digest").isNull(), "extra")
              .otherwise("altered"))
    return _differing(*records, ["archive", "offset"]).select(
        "archive", "offset", status.alias("status"), F.col("left_digest").alias("expected"),
        F.col("right_digest").alias("found"))


def _below(nodes: DataFrame, branches: DataFrame, place: str, width: int) -> DataFrame:
    """The nodes whose parent is among ``branches``."""
    return (nodes.withColumn("parent", F.floor(F.col(place) / width)).join(branches, ["archive", "parent"], "left_semi")
            .drop("parent"))
