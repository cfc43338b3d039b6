"""Column-level sealing and whole-file sealing.

* ``seal_columns``: chosen columns encrypted per row under the row owner's key,
  bound to column name and row id; other columns stay queryable in clear.  A
  NULL is sealed as a marker, so sealed columns do not reveal nulls, and the
  original type is kept in the field metadata.
* ``seal_files``: whole files encrypted under their owner's key, bound to
  their path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sealframe.functions.crypto import open_sealed, seal
from sealframe.functions.keyring import Keyring

SEALED_TYPE = "sealed_type"


def _value_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def seal_columns(df: DataFrame, ring: Keyring, columns: list[str], owner_col: str = "owner",
                 row_col: str = "_row") -> DataFrame:
    """Replace ``columns`` with sealed binary values; ``row_col`` must identify rows uniquely."""
    keyed = ring.attach(df, owner_col)
    out = []
    for f in df.schema.fields:
        if f.name in columns:
            text = F.when(F.col(f.name).isNull(), F.lit("N")).otherwise(
                F.concat(F.lit("V"), _value_text(F.col(f.name), f.dataType)))
            aad = F.concat_ws(":", F.lit(f.name), F.col(row_col).cast("string"))
            meta = {SEALED_TYPE: f.dataType.json()}
            out.append(seal(text, F.col("_key"), aad).alias(f.name, metadata=meta))
        else:
            out.append(F.col(f.name))
    return keyed.select(*out)


def open_columns(df: DataFrame, ring: Keyring, owner_col: str = "owner", row_col: str = "_row") -> DataFrame:
    """Open every column carrying sealed-type metadata back to its original type."""
    keyed = ring.attach(df, owner_col)
    out = []
    for f in df.schema.fields:
        if SEALED_TYPE in (f.metadata or {}):
            dtype = T._parse_datatype_json_string(f.metadata[SEALED_TYPE])
            aad = F.concat_ws(":", F.lit(f.name), F.col(row_col).cast("string"))
            text = open_sealed(F.col(f.name), F.col("_key"), aad).cast("string")
            body = F.substring(text, 2, 1 << 30)
            value = F.unbase64(body) if isinstance(dtype, T.BinaryType) else body.cast(dtype)
            out.append(F.when(text.startswith("V"), value).alias(f.name))
        else:
            out.append(F.col(f.name))
    return keyed.select(*out)


def seal_files(files: DataFrame, ring: Keyring, path: str) -> None:
    """Seal (path, owner, content) rows under the owner's key, bound to the path."""
    keyed = ring.attach(files, "owner")
    (keyed.select("path", "owner", seal(F.col("content"), F.col("_key"), F.col("path")).alias("ct"))
     .write.mode("overwrite").partitionBy("owner").parquet(path))


def open_files(spark: SparkSession, ring: Keyring, path: str) -> DataFrame:
    """Open sealed files: path, owner, content (fails if a file moved to another path)."""
    sealed = spark.read.parquet(path)
    keyed = ring.attach(sealed, "owner")
    return keyed.select("path", "owner", open_sealed(F.col("ct"), F.col("_key"), F.col("path")).alias("content"))
