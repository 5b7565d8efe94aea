"""Pages of a tagged key-value scan dump (DynamoDB JSON).

Each page body is ``{"Items": [...], "Count", "ScannedCount", "LastEvaluatedKey"}``; an item
maps attribute names to one-tag objects: ``S`` text, ``N`` number as text, ``BOOL``,
``NULL: true``, ``L`` list of tagged values, ``M`` map of tagged values.  Items are parsed
into ``map<string, tag struct>`` so attribute names keep their exact case, names that differ
only by case stay apart, and names containing dots are plain keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from strata.sources.tables import read_table


def _tag(inner: T.DataType | None) -> T.StructType:
    fields = [T.StructField("S", T.StringType()), T.StructField("N", T.StringType()),
              T.StructField("BOOL", T.BooleanType()), T.StructField("NULL", T.BooleanType())]
    if inner is not None:
        fields += [T.StructField("L", T.ArrayType(inner)),
                   T.StructField("M", T.MapType(T.StringType(), inner))]
    else:  # whatever lies deeper stays as JSON text
        fields += [T.StructField("L", T.StringType()), T.StructField("M", T.StringType())]
    return T.StructType(fields)


# Tagged values nested three levels deep (a map of lists of maps), enough for every
# attribute of the resident dump, e.g. pendingInformation.M.Apartments.L[i].M.block.S.
TAG0 = _tag(None)
TAG1 = _tag(TAG0)
TAG2 = _tag(TAG1)
TAG3 = _tag(TAG2)
ITEM = T.MapType(T.StringType(), TAG3)
_PAGE = T.StructType([T.StructField("Items", T.ArrayType(ITEM))])
# Items with every attribute value kept as a map of tag name -> raw JSON text.
_PAGE_TAGS = T.StructType([T.StructField(
    "Items", T.ArrayType(T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))))])


def read_item_pages(spark: SparkSession, tables_dir: str, name: str = "item_pages") -> DataFrame:
    return read_table(spark, tables_dir, name)


def read_item_dump(pages: DataFrame) -> DataFrame:
    """One row per element of ``Items`` of every page: ``page_id``, ``item_no`` and ``item``
    (``map<string, tag struct>``).  Items repeated across pages give repeated rows."""
    parsed = pages.select("page_id", F.from_json("body", _PAGE)["Items"].alias("items"))
    return parsed.select("page_id", F.posexplode("items").alias("item_no", "item"))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages that :func:`read_item_dump` gets no list of items from: ``page_id``, ``reason``, ``body``.

    The reason is ``empty`` (no body), ``invalid json`` (for example a page cut off) or ``no items``.
    """
    items = F.from_json("body", _PAGE)["Items"]
    reason = (F.when(F.coalesce(F.trim("body"), F.lit("")) == "", "empty")
              .when(F.try_parse_json("body").isNull(), "invalid json").otherwise("no items"))
    return pages.filter(items.isNull()).select("page_id", reason.alias("reason"), "body")


def read_item_tags(pages: DataFrame) -> DataFrame:
    """One row per item: ``item`` as ``map<attribute, map<tag, raw JSON text>>``."""
    parsed = pages.select("page_id", F.from_json("body", _PAGE_TAGS)["Items"].alias("items"))
    return parsed.select("page_id", F.posexplode("items").alias("item_no", "item"))
