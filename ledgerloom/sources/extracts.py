"""Raw extracts: the tables the load job receives, one dataset per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The twelve raw extracts the warehouse is built from.
RAW_TABLES = [
    "dim_product",
    "dim_sales_channel",
    "dim_campaign",
    "dim_customer",
    "dim_device",
    "fact_orders",
    "fact_shipments",
    "fact_web_events",
    "fact_device_telemetry",
    "fact_warranty_claims",
    "fact_campaign_performance",
    "fact_demand_forecast_vs_actual",
]

# Further extracts that some analyses read; a refresh loads them when listed.
MORE_TABLES = ["dim_supplier", "fact_support", "fact_inventory_snapshot", "fact_firmware_updates"]


class MissingExtractError(FileNotFoundError):
    """A raw extract the job needs is not in the extract folder."""


class Extracts:
    """A folder of raw extracts, ``<root>/<table>.parquet`` (file or folder).

    Reads are lazy and column-pruned by Spark; nothing is loaded until a
    job runs. A missing extract raises ``MissingExtractError`` naming it.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                raise MissingExtractError(
                    f"raw extract {name!r} not found at {self.path(name)}"
                ) from err
            raise

    def require(self, names: list[str]) -> None:
        """Fail before any work if one of ``names`` is missing, naming it."""
        for name in names:
            self.table(name)
