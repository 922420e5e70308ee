"""The layout of a lake: every table and model that the jobs read or write."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from delaylake import schemas
from delaylake.schemas import LINEAGE, LOADED_AT, Schema
from delaylake.storage.catalog import SqlCatalog
from delaylake.storage.folders import Folder, VersionedFolder
from delaylake.storage.models import SavedModel
from delaylake.storage.scratch import create_scratch_folder
from delaylake.storage.tables import KeyedTable, Table

RAW_SCHEMAS = {
    "ais_positions": schemas.PAYLOAD,
    "weather_reports": schemas.PAYLOAD,
    "vessel_schedules": schemas.SCHEDULE,
    "port_notices": schemas.NOTICE,
    "media_files": schemas.MEDIA_FILE,
}


class Layer:
    """A named group of tables and models."""

    def __init__(
        self, root: Folder, name: str, catalog: SqlCatalog | None = None
    ) -> None:
        self.name = name
        self.folder = root / name
        self.tables: dict[str, Table | KeyedTable] = {}
        self.contents: list[VersionedFolder] = []
        self._sql_names = catalog

    def create(self) -> None:
        for item in self.contents:
            item.current.create()

    def point_sql_name(self, name: str) -> None:
        if self._sql_names:
            self._sql_names.point(self.name, name, self.tables[name])

    def _table(self, name: str, schema: Schema, *sort_by: str) -> Table:
        table = self.tables[name] = Table(
            self.folder / name, schema, sort_by, partial(self.point_sql_name, name)
        )
        self.contents.append(table)
        return table

    def _keyed(self, name: str, schema: Schema, *keys: str, **options) -> KeyedTable:
        after_write = partial(self.point_sql_name, name)
        table = self.tables[name] = KeyedTable(
            self.folder / name, schema, keys, after_write=after_write, **options
        )
        self.contents.append(table.revisions)
        return table

    def _model(self, name: str) -> SavedModel:
        model = SavedModel(self.folder / name)
        self.contents.append(model)
        return model


class Bronze(Layer):
    """Records as ingested. The raw tables are append-only."""

    def __init__(self, root: Folder, catalog: SqlCatalog) -> None:
        super().__init__(root, "bronze", catalog)
        self.raw = {
            name: self._table(name, schema | LINEAGE)
            for name, schema in RAW_SCHEMAS.items()
        }
        self.lookups = {
            name: self._table(name, schema) for name, schema in schemas.LOOKUPS.items()
        }
        self.rejects = self._table("rejects", schemas.REJECT)
        self.load_history = self._table("load_history", schemas.LOADED_FILE)


class Silver(Layer):
    """Typed and enriched rows, plus quarantine tables for rows that jobs could not process."""

    def __init__(self, root: Folder, catalog: SqlCatalog) -> None:
        super().__init__(root, "silver", catalog)
        self.positions = self._table(
            "ais_positions",
            schemas.POSITION | LOADED_AT,
            "date(position_ts)",
            "vessel_mmsi",
        )
        self.weather = self._table(
            "weather", schemas.OBSERVATION | LOADED_AT, "voyage_id"
        )
        self.schedules = self._table("vessel_schedules", schemas.TYPED_SCHEDULE)
        self.notices = self._table(
            "port_notices_enriched", schemas.ENRICHED_NOTICE | LOADED_AT
        )
        self.embeddings = self._table(
            "doc_embeddings", schemas.EMBEDDED_NOTICE | LOADED_AT | schemas.MODEL_KEY
        )

        self.voyages = self._keyed(
            "current_voyages", schemas.TYPED_SCHEDULE, "voyage_id"
        )
        self.current_embeddings = self._keyed(
            "current_embeddings", schemas.CURRENT_EMBEDDING, "doc_id"
        )
        self.positions_by_day = self.folder / "ais_positions_by_day"
        self.vector_index = self._table("vector_index", schemas.INDEX_ENTRY)
        self.model_answers = self._keyed(
            "model_answers", schemas.MODEL_ANSWER, "text_key", "model_version"
        )
        self.text_vectors = self._table("text_vectors", schemas.TEXT_VECTOR)
        self.model_vectors = self._table("model_vectors", schemas.MODEL_VECTOR)

        self.unkeyed_schedules = self._table(
            "unkeyed_schedules", schemas.TYPED_SCHEDULE
        )
        self.unkeyed_notices = self._table(
            "unkeyed_notices", schemas.NOTICE | LOADED_AT
        )
        self.untimed_positions = self._table(
            "untimed_positions", schemas.POSITION | LOADED_AT
        )
        self.uncounted_positions = self._table(
            "uncounted_positions", schemas.POSITION | LOADED_AT
        )
        self.failed_notices = self._table("failed_notices", schemas.FAILED_NOTICE)


class Gold(Layer):
    """Consumer-facing outputs: the analysis, features, scores, alerts and models."""

    def __init__(self, root: Folder, catalog: SqlCatalog) -> None:
        super().__init__(root, "gold", catalog)
        self.analysis = self._keyed(
            "voyage_delay_analysis",
            schemas.ANALYSIS,
            "voyage_id",
            compacts_itself=False,
        )
        self.features = self._table("delay_features", schemas.FEATURES)
        self.scores = self._table("delay_scores", schemas.SCORE)
        self.watchlist = self._table("watchlist", schemas.WATCHLIST)
        self.sea_area_days = self._table("sea_area_days", schemas.SEA_AREA_DAY)
        self.topic_centres = self._table("topic_centres", schemas.TOPIC_CENTRE)

        self.voyage_weather = self._keyed(
            "voyage_weather", schemas.VOYAGE_WEATHER, "voyage_id"
        )
        self.last_positions = self._keyed(
            "last_positions", schemas.POSITION, "vessel_mmsi"
        )
        self.hourly_traffic = self._keyed(
            "hourly_traffic", schemas.HOURLY_TRAFFIC, "hour_start"
        )
        self.route_delays = self._keyed(
            "route_delays", schemas.ROUTE_DELAYS, "origin_port", "destination_port"
        )
        self.voyage_alerts = self._table(
            "voyage_alerts", schemas.VOYAGE_ALERT, "doc_id"
        )
        self.search_alerts = self._table("search_alerts", schemas.SEARCH_ALERT)
        self.plan_scores = self._table("plan_scores", schemas.PLAN_SCORE)

        self.delay_model = self._model("delay_model")
        self.outcome_model = self._model("outcome_model")
        self.selected_model = self._model("selected_model")
        self.hours_model = self._model("hours_model")
        self.notice_model = self._model("notice_model")


class State(Layer):
    """State that incremental jobs persist between runs."""

    def __init__(self, root: Folder) -> None:
        super().__init__(root, "state")
        self.vessel_names = self._keyed(
            "vessel_names", schemas.VESSEL_NAME, "vessel_mmsi"
        )
        self.weather_totals = self._keyed(
            "weather_totals", schemas.WEATHER_TOTALS, "voyage_id"
        )
        self.counted_voyages = self._keyed(
            "counted_voyages", schemas.TYPED_SCHEDULE, "voyage_id"
        )
        self.due_voyages = self._table(
            "due_voyages", schemas.DUE_VOYAGE | schemas.PERIOD, "period"
        )
        self.delay_notices = self._table(
            "delay_notices", schemas.DELAY_NOTICE | schemas.PERIOD, "period"
        )
        self.task_log = self._table("task_log", schemas.TASK_RUN)
        self.task_sizes = self.folder / "task_sizes"
        self.load_plans = self._table("load_plans", schemas.LISTED_FILE)
        self.finished_loads = self.folder / "finished_loads"

    def checkpoint(self, stream_name: str, *tables: Table) -> str:
        """Return the checkpoint location for a stream that must reset when any of ``tables`` is rebuilt."""
        name = "-".join([stream_name, *(f"v{table.version}" for table in tables)])
        return (self.folder / "checkpoints" / name).path


class Lake:
    """The bronze, silver, gold and state layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.state = State(self.root)
        self.sql_names = SqlCatalog(self.state.folder / "sql_names")
        self.bronze = Bronze(self.root, self.sql_names)
        self.silver = Silver(self.root, self.sql_names)
        self.gold = Gold(self.root, self.sql_names)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared checkpoint folder, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "lake").path)

    def exists(self) -> bool:
        return self.bronze.folder.exists()

    def create(self) -> None:
        """Create any missing layers and tables, preserving existing data."""
        for layer in (self.bronze, self.silver, self.gold):
            layer.create()

    def name_tables(self, prefix: str = "") -> None:
        """Register a view for each table in the database ``<prefix><layer>``. Later writes keep it up to date."""
        self.sql_names.turn_on(prefix)
        for layer in (self.bronze, self.silver, self.gold):
            for name in layer.tables:
                layer.point_sql_name(name)
        self.sql_names.define(
            "bronze", "weather", f"TABLE `{prefix}bronze`.weather_reports"
        )
        training_query = (
            f"SELECT * EXCEPT (voyage_id) FROM `{prefix}gold`.delay_features"
        )
        self.sql_names.define("gold", "delay_training_data", training_query)

    def superseded(self) -> list[str]:
        """Return the paths of all superseded table and model versions, for a retention job to expire."""
        layers = (self.bronze, self.silver, self.gold, self.state)
        return [
            path
            for layer in layers
            for item in layer.contents
            for path in item.superseded()
        ]
