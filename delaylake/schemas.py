"""Explicit schemas as ordered mappings of column name to Spark SQL type. Schema inference is not used."""

from __future__ import annotations

Schema = dict[str, str]

# Delay categories in priority order: ties resolve to the earlier entry.
DELAY_CATEGORIES = (
    "weather",
    "congestion",
    "inspection",
    "mechanical",
    "customs",
    "strike",
)

# Source record schemas, as defined by upstream producers.
POSITION = {
    "vessel_mmsi": "string",
    "vessel_name": "string",
    "latitude": "double",
    "longitude": "double",
    "position_ts": "timestamp_ntz",
    "speed_knots": "double",
    "nav_status": "string",
}
OBSERVATION = {
    "voyage_id": "string",
    "observed_at": "timestamp_ntz",
    "wind_speed_knots": "double",
    "wave_height_m": "double",
    "condition": "string",
}
SCHEDULE = {
    "voyage_id": "string",
    "vessel_mmsi": "string",
    "origin_port": "string",
    "destination_port": "string",
    "estimated_arrival": "timestamp_ntz",
    "actual_arrival": "timestamp_ntz",
}
NOTICE = {
    "doc_id": "string",
    "port_code": "string",
    "doc_text": "string",
    "issued_at": "timestamp_ntz",
}
MEDIA_FILE = {
    "file_name": "string",
    "file_url": "string",
    "file_type": "string",
    "size_bytes": "bigint",
}

# Externally maintained lookup tables, loaded as full snapshots.
LOOKUPS = {
    "delay_terms": {"term": "string", "category": "string"},
    "port_directory": {
        "port_code": "string",
        "port_name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "saved_searches": {
        "search_id": "bigint",
        "query_text": "string",
        "model_vector": "array<float>",
    },
    "notice_labels": {"doc_id": "string", "reviewed_category": "string"},
    "notice_vectors": {"doc_id": "string", "model_vector": "array<float>"},
}

# Bronze layer. Archived payloads that are not valid JSON are preserved in unparsed_payload.
PAYLOAD = {"raw_payload": "variant", "unparsed_payload": "string"}
LOADED_AT = {"loaded_at": "timestamp_ntz"}
LINEAGE = LOADED_AT | {"file_path": "string", "load_run": "int"}
REJECT = {
    "source": "string",
    "reason": "string",
    "bad_text": "string",
    "record_text": "string",
} | LINEAGE
LOADED_FILE = {
    "source": "string",
    "rows_loaded": "bigint",
    "rows_rejected": "bigint",
} | LINEAGE

# Archive schemas: the raw tables, lookup tables and landing files exported from another data store.
ARCHIVE = {
    "ais_positions": {"raw_payload": "string"} | LOADED_AT,
    "weather_reports": {"raw_payload": "string"} | LOADED_AT,
    "vessel_schedules": SCHEDULE | LOADED_AT,
    "port_notices": NOTICE | LOADED_AT,
    "media_files": MEDIA_FILE,
    "stage_files": {
        "file_path": "string",
        "landed_at": "timestamp_ntz",
        "file_text": "string",
    },
    **LOOKUPS,
}

# Silver layer.
DELAY = {"delay_hours": "bigint"}
TYPED_SCHEDULE = SCHEDULE | LOADED_AT | DELAY
NOTICE_HEADER = {
    "doc_id": "string",
    "port_code": "string",
    "issued_at": "timestamp_ntz",
}
ENRICHMENT = {
    "delay_category": "string",
    "notice_summary": "string",
    "extracted_delay_reason": "string",
}
ENRICHED_NOTICE = NOTICE_HEADER | {"doc_text": "string"} | ENRICHMENT
EMBEDDED_NOTICE = NOTICE_HEADER | {"embedding_vector": "array<float>"}
CURRENT_EMBEDDING = (
    EMBEDDED_NOTICE
    | LOADED_AT
    | {"doc_text": "string", "merge_action": "string", "merge_label": "string"}
)
MODEL_KEY = {"text_key": "string", "model_version": "string"}
TEXT_VECTOR = MODEL_KEY | {"embedding_vector": "array<float>"}
MODEL_OUTCOME = {"model_version": "string", "error": "string"}
MODEL_ANSWER = {"text_key": "string"} | ENRICHMENT | MODEL_OUTCOME
FAILED_NOTICE = NOTICE | LOADED_AT | MODEL_OUTCOME
MODEL_VECTOR = {
    "item_kind": "string",
    "item_id": "string",
    "port_code": "string",
    "issued_at": "timestamp_ntz",
    "model_version": "string",
    "embedding_vector": "array<float>",
}
INDEX_ENTRY = {
    "level": "int",
    "cell": "bigint",
    "child": "bigint",
    "doc_id": "string",
    "vector": "binary",
}

# Gold layer.
ANALYSIS = {
    "voyage_id": "string",
    "vessel_name": "string",
    "delay_hours": "bigint",
    "avg_wind_speed": "double",
    "max_wave_height": "double",
    "port_queue_depth": "bigint",
    "delay_category": "string",
    "extracted_delay_reason": "string",
    "predicted_risk_score": "double",
}
CONDITIONS = {
    "route_historical_delay_avg": "double",
    "weather_risk_score": "double",
    "port_congestion_index": "bigint",
}
FEATURES = (
    {"voyage_id": "string", "days_to_arrival": "bigint"}
    | CONDITIONS
    | {"is_delayed": "int"}
)
SCORE = {
    "voyage_id": "string",
    "predicted_is_delayed": "int",
    "delay_probability": "double",
}
PLAN_SCORE = (
    {"voyage_id": "string"} | LOADED_AT | CONDITIONS | {"delay_probability": "double"}
)
WATCHLIST = {
    "voyage_id": "string",
    "vessel_name": "string",
    "destination_port": "string",
    "estimated_arrival": "timestamp_ntz",
    "predicted_risk_score": "double",
    "delay_probability": "double",
}
VOYAGE_WEATHER = {
    "voyage_id": "string",
    "observations": "bigint",
    "avg_wind_speed": "double",
    "max_wave_height": "double",
    "last_observed_at": "timestamp_ntz",
    "last_condition": "string",
}
ROUTE_DELAYS = {
    "origin_port": "string",
    "destination_port": "string",
    "voyages": "bigint",
    "arrived_voyages": "bigint",
    "late_voyages": "bigint",
    "total_delay_hours": "bigint",
}
HOURLY_TRAFFIC = {
    "hour_start": "timestamp_ntz",
    "reports": "bigint",
    "vessels": "bigint",
    "anchored_vessels": "bigint",
}
VOYAGE_ALERT = {
    "voyage_id": "string",
    "doc_id": "string",
    "port_code": "string",
    "delay_category": "string",
}
SEARCH_ALERT = {"search_id": "bigint"} | NOTICE_HEADER | {"similarity": "double"}
SEA_AREA_DAY = {
    "cell_lat": "int",
    "cell_lon": "int",
    "position_date": "date",
    "reports": "bigint",
    "vessel_sketch": "binary",
}
TOPIC_CENTRE = {"cluster_id": "int", "centre": "array<double>"}

# Intermediate state for incremental jobs.
LISTED_FILE = {
    "source": "string",
    "file_path": "string",
    "size": "bigint",
    "batch": "int",
}
VESSEL_NAME = {"vessel_mmsi": "string", "vessel_name": "string"}
WEATHER_TOTALS = {
    "voyage_id": "string",
    "wind_sum": "double",
    "wind_count": "bigint",
    "max_wave_height": "double",
}
PERIOD = {"period": "bigint"}
DUE_VOYAGE = {
    "voyage_id": "string",
    "port_code": "string",
    "estimated_arrival": "timestamp_ntz",
}
DELAY_NOTICE = NOTICE_HEADER | {"delay_category": "string"}

# Job run reports and metrics.
TYPING_REPORT = {
    "step_no": "int",
    "step_name": "string",
    "source_rows": "bigint",
    "target_rows": "bigint",
}
NAMED_TABLE_REPORT = {
    "run_no": "int",
    "table_name": "string",
    "row_count": "bigint",
    "late_rows": "bigint",
    "risk_total": "double",
}
SELECTION_REPORT = {
    "candidate": "int",
    "test_month": "string",
    "description": "string",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "auc": "double",
    "chosen": "boolean",
}
TASK_RUN = {
    "cycle": "int",
    "task": "string",
    "ran": "boolean",
    "new_rows": "bigint",
    "target_rows": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
