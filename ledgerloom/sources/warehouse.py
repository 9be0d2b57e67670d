"""The layered warehouse: catalog namespaces raw, silver, gold and mart.

Tables are Parquet folders under the session's warehouse location
(``<root>/<layer>.db/<table>/<version>``), registered in the session catalog so
they can be read with ``spark.table("silver.fact_orders")`` or SQL. Every
write makes a new version in a folder of its own and then points the catalog at
it, so running readers keep the version they opened and a failed write leaves the
table as it was. ``remove_replaced`` deletes versions that nobody reads any more.
A write reports the rows it wrote, counted while writing (``DataFrame.observe``) rather than by a
second scan.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import warehouse_root

LAYERS = ("raw", "silver", "gold", "mart")

# Tables whose schema changes are dropped and created again; jobs of one
# session must not meet them in between.
_CATALOG = threading.RLock()


class Warehouse:
    """Read and write layer tables of the warehouse at ``root``.

    ``root`` defaults to the session's ``spark.sql.warehouse.dir``, which on
    a cluster is shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._versions: dict[str, list[str]] = {}

    def ensure_layers(self) -> None:
        """Create the four layer namespaces if they are absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}.db/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def write(self, df: DataFrame, layer: str, name: str) -> int:
        """Replace ``layer.name`` with ``df`` (data and schema); return its rows.

        The rows go to a new folder; the catalog entry moves there once they
        are all written.
        """
        observed = Observation(f"{layer}.{name}")
        counted = df.observe(observed, F.count(F.lit(1)).alias("rows"))
        path = f"{self.location(layer, name)}/{uuid.uuid4().hex}"
        counted.write.parquet(path)
        self._register(layer, name, path)
        self._versions.setdefault(f"{layer}.{name}", []).append(path)
        return int(observed.get["rows"])

    def _register(self, layer: str, name: str, path: str) -> None:
        schema = self.spark.read.parquet(path).schema
        with _CATALOG:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
            if self.exists(layer, name) and self.spark.table(f"{layer}.{name}").schema == schema:
                self.spark.sql(f"ALTER TABLE {layer}.{name} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(f"{layer}.{name}")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
                self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet")

    def remove_replaced(self) -> int:
        """Delete the versions that this object wrote and has replaced since; return their number.

        Call it when no result read from an earlier version is still in use.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        removed = 0
        for versions in self._versions.values():
            while len(versions) > 1:
                path = jvm.org.apache.hadoop.fs.Path(versions.pop(0))
                removed += bool(path.getFileSystem(conf).delete(path, True))
        return removed

    def table(self, layer: str, name: str, columns: list[str] | None = None) -> DataFrame:
        """Scan a table, whole or the listed columns in the listed order.

        An unknown column name is an error. Only the listed columns are read
        from storage (column pruning reaches the Parquet scan).
        """
        with _CATALOG:
            df = self.spark.table(f"{layer}.{name}")
        if columns is None:
            return df
        unknown = [c for c in columns if c not in df.columns]
        if unknown:
            raise ValueError(f"{layer}.{name} has no column(s) {unknown}")
        return df.select(*columns)

    def reload(self, df: DataFrame, layer: str, name: str) -> int:
        """Empty ``layer.name`` and append ``df`` by column name; keep the schema.

        Each target column takes the input column of the same name (case-
        insensitive), cast to the target type; target columns missing from
        the input are NULL; an input column the target lacks is an error.
        The new rows become a version of their own, so readers never see the
        table empty.
        """
        return self.write(align_to_schema(df, self.table(layer, name).schema), layer, name)

    def create_empty(self, layer: str, name: str, schema: StructType) -> None:
        """Create ``layer.name`` with ``schema`` and no rows."""
        self.write(self.spark.createDataFrame([], schema), layer, name)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder, cast and fill ``df``'s columns to match ``schema`` by name."""
    by_lower = {c.lower(): c for c in df.columns}
    wanted = {f.name.lower() for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in wanted]
    if extra:
        raise ValueError(f"input column(s) {extra} do not exist in the target table")
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(source) if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
