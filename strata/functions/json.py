"""Reading JSON text by the type of its values.

``from_json`` turns numbers into text and text into numbers where a schema asks for it, and stops reading after the first
value.  These expressions go through Spark's variant type, which keeps the type of every value.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: How a variant's type begins, and the JSON type that it stands for.
_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _type_name(value: Column) -> Column:
    """How the type of a variant begins."""
    return F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)


def _type(value: Column) -> Column:
    """The JSON type of a variant: a number unless it is one of the others."""
    name = _type_name(value)
    found = F.lit("number")
    for start, json_type in _TYPES.items():
        found = F.when(name == start, F.lit(json_type)).otherwise(found)
    return F.when(value.isNotNull(), found)


def json_object(text: Column) -> Column:
    """The text as a variant if it is one JSON object and nothing more, else null."""
    # Within brackets, whatever follows the first value is an error or a second element.
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).cast("array<variant>")
    return F.when((F.size(values) == 1) & F.schema_of_variant(F.get(values, F.lit(0))).startswith("OBJECT"), F.get(values, F.lit(0)))


def string_field(value: Column, name: str) -> Column:
    """A field of a variant object if it is a JSON string, else null."""
    path = f"$['{name}']"
    is_string = F.schema_of_variant(F.try_variant_get(value, path, "variant")) == "STRING"
    return F.when(is_string, F.try_variant_get(value, path, "string"))


def number_field(value: Column, name: str) -> Column:
    """A field of a variant object as double if it is a JSON number, else null."""
    path = f"$['{name}']"
    return F.when(_type(F.try_variant_get(value, path, "variant")) == "number", F.try_variant_get(value, path, "double"))


def field_types(value: Column) -> Column:
    """The fields of a variant object, in the order of their names: ``array<struct<field, json_type>>``."""
    # Looked up, not compared: within ``transform`` each comparison would work out the type again.
    types = F.create_map(*[F.lit(text) for pair in _TYPES.items() for text in pair])
    return F.transform(F.map_entries(value.cast("map<string,variant>")), lambda e: F.struct(
        e["key"].alias("field"),
        F.when(e["value"].isNull(), F.lit("null"))
        .otherwise(F.coalesce(F.try_element_at(types, _type_name(e["value"])), F.lit("number"))).alias("json_type")))
