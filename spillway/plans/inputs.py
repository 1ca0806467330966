"""Reading a folder of landed tables and the derived tables every job shares."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spillway.operators.network import DrainageNetwork, max_rounds_for
from spillway.session import materialize, prepare
from spillway.sources.alerts import alert_times, split_alerts
from spillway.sources.grid import drainage_network_build
from spillway.sources.status import latest_candidates, latest_status, status_feed_ingest
from spillway.sources.tables import read_table, table_path

# The network depends only on the rasters, so one build serves every job of
# a session on the same folder (its jump tables are checkpointed files).
_NETWORKS: dict[tuple, DrainageNetwork] = {}


def _signature(spark: SparkSession, root: str) -> tuple:
    """Sizes and change times of the rasters' files, on whatever storage Spark reads."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    out = []
    for name in ("grid_tiles", "flow_grid"):
        path = hadoop.Path(table_path(root, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        out.append(tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)))
    return tuple(out)


class Inputs:
    """Lazy access to the tables of one folder, or to one company's share of them."""

    def __init__(self, spark: SparkSession, root: str, company: str | None = None):
        self.spark = prepare(spark)
        self.root = root
        self.company = company
        self._memo: dict = {}

    def memo(self, key, build):
        """Share one derived DataFrame between the products of a single job."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _own(self, table: DataFrame) -> DataFrame:
        return table if self.company is None else table.where(F.col("company") == self.company)

    @cached_property
    def companies(self) -> DataFrame:
        return self._own(self.table("water_companies"))

    @cached_property
    def tiles(self) -> DataFrame:
        return self._own(self.table("grid_tiles"))

    @cached_property
    def cells(self) -> DataFrame:
        return drainage_network_build(self.tiles, self.table("flow_grid"))

    @cached_property
    def max_rounds(self) -> int:
        return max_rounds_for(self.tiles)

    def network(self, strict: bool = True) -> DrainageNetwork:
        key = (self.spark.sparkContext.applicationId, self.root, _signature(self.spark, self.root), strict, self.company)
        net = _NETWORKS.get(key)
        if net is None:
            net = DrainageNetwork.build(self.cells, self.tiles, strict=strict)
            _NETWORKS[key] = net
        return net

    @cached_property
    def status_rows(self) -> DataFrame:
        """The clean status table as a plan: a job that reads it once filters and prunes at the scan."""
        return status_feed_ingest(self.table("edm_status"), self.companies)

    def latest(self, as_of=None) -> DataFrame:
        """Each monitor's latest clean status at a time, stored once per job: one row per monitor.

        It comes from the clean status table if the job has stored that already.
        """
        def found() -> DataFrame:
            rows = self.__dict__.get("status_clean")
            if rows is None:
                rows = status_feed_ingest(latest_candidates(self.table("edm_status"), self.companies, as_of), self.companies)
            return materialize(latest_status(rows, as_of))

        return self.memo(("latest", str(as_of)), found)

    @cached_property
    def status_clean(self) -> DataFrame:
        """The clean status table, resolved once and shared by every consumer of the job."""
        return materialize(self.status_rows)

    @cached_property
    def alert_split(self) -> tuple[DataFrame, DataFrame]:
        """(clean, rejected) alerts from one de-duplication of the log."""
        return split_alerts(self.table("edm_alerts"), materialize)

    @property
    def alert_rows(self) -> DataFrame:
        """Clean alerts without permits as a plan, for jobs that read them once."""
        return alert_times(self.table("edm_alerts"))

    @property
    def alerts_clean(self) -> DataFrame:
        return self.alert_split[0]

    @property
    def alerts_rejected(self) -> DataFrame:
        return self.alert_split[1]
