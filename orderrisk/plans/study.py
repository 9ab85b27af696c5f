"""Shared stages of one raw-table folder, built once per process and stored in the workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderrisk.operators import cohort as C
from orderrisk.operators import features as Fe
from orderrisk.sources.raw import RawTables
from orderrisk.sources.stages import StageStore


class Study:
    """Raw tables plus lazily built, stored stages (cohort, roll-ups, master feature table)."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", state: frozenset = frozenset()):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawTables(spark, source_dir, fmt)
        self.store = StageStore(spark, source_dir, state)
        self.models: dict = {}  # fitted models by scenario and kind

    def path(self, name: str) -> str:
        return self.store.path(name)

    # -- cohort -----------------------------------------------------------------------------
    def latest_reviews(self) -> DataFrame:
        return self.store.get("latest_reviews", lambda: C.latest_review(self.raw.order_reviews), [])

    def cohort(self) -> DataFrame:
        def build() -> DataFrame:
            kept = C.exclude_periods(C.filter_status(self.raw.shop_orders.select(*C.ORDER_COLUMNS)))
            labelled = C.label_targets(C.attach_review(kept, self.latest_reviews()))
            return C.temporal_split(labelled).select(*C.COHORT_COLUMNS)
        return self.store.get("cohort", build)

    # -- features ---------------------------------------------------------------------------
    def centroids(self) -> DataFrame:
        return self.store.get("geo_centroids", lambda: Fe.geo_centroids(self.raw.geolocation), [])

    def item_features(self) -> DataFrame:
        return self.store.get("order_item_features", lambda: Fe.order_item_features(
            self.raw.order_items, self.raw.products, self.raw.category_translation), [])

    def payment_features(self) -> DataFrame:
        return self.store.get("order_payment_features", lambda: Fe.payment_rollup(self.raw.order_payments), [])

    def master(self) -> DataFrame:
        """Feature table plus ``seller_rep_id`` and purchase time, one row per cohort order."""
        return self.store.get("order_master", lambda: Fe.order_master(
            self.cohort(), self.raw.shop_customers, self.raw.sellers, self.item_features(),
            self.payment_features(), self.centroids()))

    def features(self) -> DataFrame:
        return Fe.feature_table(self.master())

    # -- scores -----------------------------------------------------------------------------
    def standin_scores(self) -> DataFrame:
        from orderrisk.operators.standin import standin_scores
        return self.store.get("scores_standin", lambda: standin_scores(self.features()), ["scenario"])


def source_state(spark: SparkSession, source_dir: str) -> frozenset:
    """Name, size and time of every input file: equal only while the raw tables are unchanged."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = set()
    while files.hasNext():
        file = files.next()
        found.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return frozenset(found)


_STUDIES: dict[tuple[int, str], tuple[frozenset, Study]] = {}


def study(spark: SparkSession, source_dir: str) -> Study:
    """The study of one source folder; its stored stages are built anew once an input file has changed."""
    key, state = (id(spark), source_dir), source_state(spark, source_dir)
    if key not in _STUDIES or _STUDIES[key][0] != state:
        _STUDIES[key] = (state, Study(spark, source_dir, state=state))
    return _STUDIES[key][1]
