"""Readers (and the matching writers) for the sources and tables the jobs use."""

from strata.sources.documents import read_documents
from strata.sources.item_dump import read_item_dump, read_item_pages, read_item_tags
from strata.sources.jdbc import read_jdbc
from strata.sources.layers import (
    compact_layer, read_layer, read_layer_versions, resolve_layer, write_layer, write_layer_batch,
    write_table,
)
from strata.sources.messages import read_topic, read_topic_stream
from strata.sources.tables import read_table, spread, table_stream_path

__all__ = [
    "compact_layer", "read_documents", "read_item_dump", "read_item_pages", "read_item_tags",
    "read_jdbc", "read_layer", "read_layer_versions", "read_table", "read_topic",
    "read_topic_stream", "resolve_layer", "spread", "table_stream_path", "write_layer",
    "write_layer_batch", "write_table",
]
