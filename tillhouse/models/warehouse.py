"""Access to raw tables and models by name, whether stored or derived.

`warehouse[name]` reads a model's stored table if it exists and otherwise derives the model from
its inputs. This lets every check and report run on either a built warehouse or raw tables.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.products import (
    normalize_generic_skus,
    with_generic_skus_metadata,
)
from tillhouse.functions.vocabulary import GENERIC_SKUS
from tillhouse.models.definitions import FAMILY_VIEW, FAMILY_VIEW_MARTS, MODELS
from tillhouse.models.families import family_performance_sql
from tillhouse.operators.joins import anti_join
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.csv_exports import (
    EXPORT_TABLES,
    REEXPORT_TABLES,
    get_valid_records,
)
from tillhouse.sources.raw import SCHEMAS, raw_path, read_raw
from tillhouse.sources.records import add_record, read_latest_record
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import Table
from tillhouse.sources.views import publish_views, table_sql


class Warehouse:
    """The raw Parquet tables in `source` and the tables stored under `root`.

    If `root` is None, nothing is stored. If `source` is None, the raw tables are those loaded from CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        root: str | None = None,
        generic_skus: Sequence[str] = GENERIC_SKUS,
    ):
        self.spark = spark
        self.source = source
        self.root = root
        self.generic_skus = normalize_generic_skus(generic_skus)
        self._given: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open a built warehouse, or wrap a directory of raw tables as a warehouse without storage."""
        settings = read_latest_record(spark, f"{location}/_settings")
        if settings is None:
            return cls(spark, str(location))
        return cls(spark, settings["source"], str(location), settings["generic_skus"])

    @classmethod
    def create(
        cls, spark: SparkSession, location: str | None, target: str | None = None
    ) -> "Warehouse":
        """Return a writable warehouse, preserving any existing tables and generic SKU settings.

        The root is `target` if given, then `location` if that is a built warehouse, and otherwise a
        scratch directory. Raw tables come from `location`.
        """
        source_warehouse = cls.open(spark, location) if location else cls(spark, None)
        root = (
            target or source_warehouse.root or create_scratch_folder(spark, "warehouse")
        )
        warehouse = cls(
            spark,
            source_warehouse.source
            and files.qualify_path(spark, source_warehouse.source),
            str(root),
        )
        warehouse.record_settings(cls.open(spark, root).generic_skus)
        return warehouse

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], generic_skus: Sequence[str] = GENERIC_SKUS
    ) -> "Warehouse":
        """Create a warehouse without storage that derives its models from the given raw tables or models."""
        return cls(
            next(iter(tables.values())).sparkSession, None, None, generic_skus
        ).standing_in(tables)

    def standing_in(self, overrides: Mapping[str, DataFrame]) -> "Warehouse":
        """Return a copy of this warehouse with the named tables overridden by the given DataFrames."""
        warehouse = Warehouse(self.spark, self.source, self.root, self.generic_skus)
        view_overrides = {
            name: overrides[model.served_by]
            for name, model in MODELS.items()
            if model.served_by in overrides
        }
        warehouse._given = {**self._given, **view_overrides, **overrides}
        return warehouse

    def __getitem__(self, name: str) -> DataFrame:
        """Return the current rows of a raw table or model, without hidden columns."""
        df = self.with_hidden(name)
        return df.drop(*MODELS[name].hidden) if name in MODELS else df

    def with_hidden(self, name: str) -> DataFrame:
        """Return a raw table or model, including the hidden columns used only by merges."""
        if name in (resolved := self._given | self._derived):
            return resolved[name]
        model = MODELS.get(name)
        is_stored = model and self.holds(table_name := model.served_by or name)
        df = self.table(table_name).read() if is_stored else self._derive(name)
        if model and model.uses_key_rule:
            df = with_generic_skus_metadata(df, self.generic_skus)
        if self.root is None:
            self._derived[name] = df
        return df

    def before_merges(self, *names: str) -> "Warehouse":
        """Return this warehouse, or one derived from its raw tables if any named table includes re-exports."""
        versions = filter(None, (self.table(name).version() for name in names))
        if not any(
            version.key or "exported_at" in version.struct.names for version in versions
        ):
            return self
        return Warehouse.of(
            {name: self[name] for name in EXPORT_TABLES.values()}, self.generic_skus
        )

    def table(self, name: str, layer: str | None = None) -> Table:
        """Return a table's storage handle. The layer is inferred for models and loaded exports."""
        if self.root is None:
            raise ValueError(f"{name} is not stored: this warehouse has no root folder")
        layer = layer or ("raw" if name in SCHEMAS else MODELS[name].layer)
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def holds(self, name: str, *columns: str) -> bool:
        """Return whether the table has a committed version that contains the given columns."""
        version = self.table(name).version() if self.root else None
        return version is not None and set(columns) <= set(version.struct.names)

    def store(self, name: str, stamp: str | None = None) -> None:
        """Recompute a model from its current inputs and overwrite its table."""
        model = MODELS[name]
        expected_rows = self[model.inputs[0]].count() if model.keeps_rows else None
        self.table(name).replace(
            self._derive(name, to_store=True), stamp, expected_rows=expected_rows
        )

    def store_missing(self, *names: str) -> None:
        """Store the named models in parallel, skipping those already stored."""
        run_in_parallel(
            self.spark, self.store, [name for name in names if not self.holds(name)]
        )

    def rebuild(self, name: str) -> DataFrame:
        """Store one model, refresh the family view if affected, and return the stored rows."""
        self.store(name)
        self.follow_changes(name)
        return self[name]

    def keep_check(self, name: str, result: DataFrame) -> DataFrame:
        """Store the result of a check in the validation layer, and return the stored rows."""
        table = self.table(name, "validation")
        table.replace(result)
        return table.read()

    def follow_changes(self, *names: str) -> None:
        """Publish the family report and its three marts as views, if any mart is in `names` and all are stored.

        The views are created in the current database and are visible to every session sharing the catalog.
        """
        if set(names) & set(FAMILY_VIEW_MARTS) and all(
            map(self.holds, FAMILY_VIEW_MARTS)
        ):
            mart_queries = {
                name: table_sql(self.table(name), MODELS[name].hidden)
                for name in FAMILY_VIEW_MARTS
            }
            report_query = family_performance_sql(
                *(self[name] for name in MODELS[FAMILY_VIEW].inputs)
            )
            publish_views(self.spark, {**mart_queries, FAMILY_VIEW: report_query})

    def record_settings(self, generic_skus: Sequence[str]) -> None:
        """Save the source and generic SKUs, so later jobs derive product keys that match the stored tables."""
        self.generic_skus = normalize_generic_skus(generic_skus)
        settings_dir = f"{self.root}/_settings"
        saved_settings = read_latest_record(self.spark, settings_dir) or {"number": 0}
        settings = {
            **saved_settings,
            "source": self.source,
            "generic_skus": list(self.generic_skus),
        }
        if settings != saved_settings:
            add_record(
                self.spark,
                settings_dir,
                {**settings, "number": saved_settings["number"] + 1},
            )

    def _derive(self, name: str, to_store: bool = False) -> DataFrame:
        if name in REEXPORT_TABLES.values():
            return self._later_exports(name)
        if name in SCHEMAS and self.source:
            return read_raw(self.spark, self.source, name)
        if name in SCHEMAS:
            return get_valid_records(self.table(name).read())
        model = MODELS[name]
        inputs = [self.with_hidden(upstream) for upstream in model.inputs]
        passthrough_columns = (
            column for column in model.hidden if column in inputs[0].columns
        )
        options = {"generic_skus": self.generic_skus} if model.uses_key_rule else {}
        if model.stored_wide:
            options["wide"] = to_store
        return model.build(*inputs, *passthrough_columns, **options)

    def _later_exports(self, name: str) -> DataFrame:
        """Union source and ingested re-exports, preferring the ingested export for the same `exported_at`."""
        if self.source and files.exists(self.spark, raw_path(self.source, name)):
            source_df = read_raw(self.spark, self.source, name)
        else:
            source_df = self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        if not self.holds(name):
            return source_df
        ingested_df = self.table(name).read()
        return anti_join(source_df, ingested_df, ["exported_at"]).unionByName(
            get_valid_records(ingested_df)
        )
