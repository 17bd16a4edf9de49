"""Declared schemas of all inputs and outputs, as ordered ``{column: type}`` mappings."""

from collections.abc import Mapping

Schema = Mapping[str, str]

LISTING = {
    "original_id": "string",
    "title": "string",
    "genre": "string",
    "categories": "string",
    "real_installs": "string",
    "reviews": "bigint",
    "score": "double",
}
LABELS = {"psychographic_class": "string", "motivational_driver": "string"}
DETAILS = {
    "primary_motivation": "string",
    "emotional_payoff": "string",
    "success_metric": "string",
}
COORDINATES = {"embedding_x": "double", "embedding_y": "double"}
VERDICT = {
    "llm_psychographic": "string",
    "llm_driver": "string",
    "llm_reasoning": "string",
}

# The non-key columns of a listing.
LISTING_ATTRIBUTES = tuple(name for name in LISTING if name != "original_id")

INPUT_TABLES: dict[str, Schema] = {
    "apps": {"seq": "bigint", **LISTING},
    "listing_lines": {"line_id": "bigint", "raw_line": "string"},
    "app_updates": {
        "update_id": "bigint",
        "crawled_at": "timestamp",
        **LISTING,
        "delisted": "boolean",
    },
    "genre_rules": {"genre": "string", **LABELS},
    "keyword_rules": {"keyword": "string", "rule_rank": "int", **LABELS},
    "driver_profiles": {"motivational_driver": "string", **DETAILS},
    "app_vectors": {
        "call_id": "bigint",
        "original_id": "string",
        "embedding": "array<float>",
    },
    "judge_replies": {
        "reply_id": "bigint",
        "original_id": "string",
        "replied_at": "timestamp",
        "response": "string",
    },
    "map_positions": {"point_id": "bigint", "original_id": "string", **COORDINATES},
    "explorer_requests": {
        "request_id": "bigint",
        "class_facet": "string",
        "driver_facet": "string",
        "search_text": "string",
        "point_index": "bigint",
    },
    "usage_logs": {
        "log_id": "bigint",
        "user_id": "bigint",
        "original_id": "string",
        "started_at": "timestamp",
        "active_seconds": "int",
    },
}

LABELLED_APPS = {**LISTING, **LABELS, **DETAILS, "classification_method": "string"}
CLASSIFIED_APPS = {**LABELLED_APPS, **COORDINATES}
AUDIT_LOG = {
    "original_id": "string",
    "title": "string",
    "genre": "string",
    **LABELS,
    **VERDICT,
    "audit_matched": "int",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
