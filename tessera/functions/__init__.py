"""Column expressions used across the jobs; all are native Spark expressions (no Python UDFs)."""

from tessera.functions.keys import entity_id, key_form
from tessera.functions.text import (
    clean_token,
    first_tab_key,
    first_tab_value,
    has_tab,
    is_int32_text,
    runs_of,
)
from tessera.functions.urls import form_encode, legacy_encode, lookup_url

__all__ = [
    "clean_token",
    "entity_id",
    "first_tab_key",
    "first_tab_value",
    "form_encode",
    "has_tab",
    "is_int32_text",
    "key_form",
    "legacy_encode",
    "lookup_url",
    "runs_of",
]
