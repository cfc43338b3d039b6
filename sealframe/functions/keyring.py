"""Owner keys as a small DataFrame that is joined, never inlined.

A key written as a literal would appear in every printed query plan, and AES
over literals is constant-folded into one ciphertext for all rows.  Keys are
therefore read from the owners table and attached to rows by a join, so they
stay out of plan text and every row gets its own random IV.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# AES accepts 128-, 192- and 256-bit keys.
KEY_LENGTHS = (16, 24, 32)

# Above this many members the keyring is joined with a shuffle instead of a broadcast.
BROADCAST_MAX_ROWS = 200_000


def key_usable(key: Column) -> Column:
    """True when a binary key has an AES length."""
    return F.coalesce(F.length(key).isin(*KEY_LENGTHS), F.lit(False))


class Keyring:
    """Usable keys of consortium members: columns ``_key_owner`` and ``_key``.

    The member count is taken once so that every join knows whether the ring
    may be broadcast.
    """

    def __init__(self, owners: DataFrame, owner_col: str = "owner", key_col: str = "sym_key"):
        self.df = (owners.where(F.col(owner_col).isNotNull() & key_usable(F.col(key_col)))
                   .select(F.col(owner_col).alias("_key_owner"), F.col(key_col).alias("_key"))
                   .dropDuplicates(["_key_owner"]))
        self._rows = None
        self._owners = None

    @property
    def rows(self) -> int:
        if self._rows is None:
            self._rows = self.df.count()
        return self._rows

    def side(self) -> DataFrame:
        return F.broadcast(self.df) if self.rows <= BROADCAST_MAX_ROWS else self.df

    def attach(self, df: DataFrame, owner: Column | str, how: str = "inner") -> DataFrame:
        """Add ``_key`` to each row by its owner; rows of keyless owners drop out (inner)."""
        owner = F.col(owner) if isinstance(owner, str) else owner
        return df.join(self.side(), owner == F.col("_key_owner"), how).drop("_key_owner")

    def owners(self) -> list[str]:
        """Names of members with usable keys (collected once; the ring's frame never changes)."""
        if getattr(self, "_owners", None) is None:
            self._owners = [r[0] for r in self.df.select("_key_owner").collect()]
        return list(self._owners)

    def require(self, owners: list[str]) -> None:
        """Raise naming every requested owner that has no usable key."""
        have = set(self.owners())
        missing = sorted(o for o in set(owners) if o not in have)
        if missing:
            raise PermissionError(f"no usable key for owner(s): {', '.join(missing)}")

    def restrict(self, owners: list[str]) -> "Keyring":
        ring = Keyring.__new__(Keyring)
        ring.df = self.df.where(F.col("_key_owner").isin(list(owners)))
        ring._rows = None
        return ring

    @staticmethod
    def generated(spark, names: list[str]) -> "Keyring":
        """Fresh random 256-bit keys for principals of one session (never written out)."""
        return Keyring(Keyring.session_owners(spark, names))

    @staticmethod
    def session_owners(spark, names: list[str]) -> DataFrame:
        """An owners table with fresh random keys, for data whose members' keys are not at hand."""
        import os

        rows = [(n, bytearray(os.urandom(32))) for n in names]
        return spark.createDataFrame(rows, "owner string, sym_key binary")

    def union(self, other: "Keyring") -> "Keyring":
        ring = Keyring.__new__(Keyring)
        ring.df = self.df.unionByName(other.df)
        ring._rows = None
        return ring

    def renamed(self, mapping: dict[str, str]) -> "Keyring":
        """A keyring whose entries are the keys of other owners: new name -> source owner."""
        spark = self.df.sparkSession
        pairs = spark.createDataFrame(list(mapping.items()), "alias string, src string")
        ring = Keyring.__new__(Keyring)
        ring.df = (pairs.join(self.df, pairs.src == self.df._key_owner)
                   .select(F.col("alias").alias("_key_owner"), "_key"))
        ring._rows = None
        return ring


def keyring_report(owners: DataFrame, specs: DataFrame) -> DataFrame:
    """One row per owner named in the member list or in the dataset specs.

    ``known``: listed as a member; ``key_ok``: key of an AES length;
    ``can_release``: may receive results (a null flag is false);
    ``datasets``: number of dataset specs naming the owner.
    """
    members = owners.groupBy("owner").agg(
        F.lit(True).alias("known"),
        F.max(key_usable(F.col("sym_key"))).alias("key_ok"),
        F.max(F.coalesce(F.col("result_release"), F.lit(False))).alias("can_release"))
    used = specs.groupBy("owner").agg(F.count(F.lit(1)).alias("datasets"))
    return (members.join(used, "owner", "full")
            .where(F.col("owner").isNotNull())
            .select("owner",
                    F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("key_ok", F.lit(False)).alias("key_ok"),
                    F.coalesce("can_release", F.lit(False)).alias("can_release"),
                    F.coalesce("datasets", F.lit(0)).cast("bigint").alias("datasets")))
