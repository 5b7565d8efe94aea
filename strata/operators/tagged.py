"""Unwrapping tagged key-value items (DynamoDB JSON) into typed columns.

Items come from ``strata.sources.item_dump.read_item_dump`` as ``map<attribute, tag struct>``
where a tag struct has the fields ``S``, ``N``, ``BOOL``, ``NULL``, ``L`` and ``M``.  Each
function here returns a Column, so a whole table is unwrapped in one projection.  An absent
attribute or a ``NULL`` tag gives null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from strata.functions import empty_to_null, parse_flags


def attr(item: Column, name: str) -> Column:
    """The tag struct of attribute ``name``, matched by exact name (case and dots kept)."""
    return item.getItem(name)


def unwrap_string(tag: Column) -> Column:
    """``{S: v}`` to the text ``v``."""
    return tag["S"]


def unwrap_text(tag: Column) -> Column:
    """The value of an ``S`` or ``N`` tag as text."""
    return F.coalesce(tag["S"], tag["N"])


def unwrap_number(tag: Column, dtype: str = "bigint") -> Column:
    """``{N: v}`` cast to ``dtype``; values that do not fit give null."""
    return tag["N"].try_cast(dtype)


def unwrap_flag(tag: Column) -> Column:
    """``{BOOL: v}`` to the boolean ``v``; a ``NULL`` tag gives null."""
    return tag["BOOL"]


def resolve_mixed_flag(tag: Column) -> Column:
    """A flag stored as ``BOOL`` or as ``S`` flag text (``có``, ``no``, ...)."""
    return F.coalesce(tag["BOOL"], parse_flags(tag["S"]))


def resolve_nullable_text(tag: Column) -> Column:
    """``S`` text unless empty; a ``NULL`` tag or empty text gives null."""
    return empty_to_null(tag["S"])


def unwrap_string_list(tag: Column) -> Column:
    """``{L: [{S: ...}, ...]}`` to ``array<string>``; null when the attribute is absent."""
    return F.transform(tag["L"], lambda x: x["S"])


def unwrap_map(tag: Column, fields: Sequence[str]) -> Column:
    """``{M: {f: tag}}`` to a struct of the given fields' values (null when absent)."""
    m = tag["M"]
    return F.struct(*[unwrap_text(m.getItem(f)).alias(f) for f in fields])


def unwrap_record_list(tag: Column, fields: Sequence[str]) -> Column:
    """``{L: [{M: {...}}, ...]}`` to an array of structs of the given fields, order kept."""
    return F.transform(tag["L"], lambda x: F.struct(
        *[x["M"].getItem(f)["S"].alias(f) for f in fields]))


def tag_names(tags: Column) -> Column:
    """The tag keys of an attribute value parsed as ``map<tag, raw text>``."""
    return F.map_keys(tags)


# Output layout of the resident dump: (column, rule) in table order.
PLAIN_TEXT = ["userId", "FullName", "Phone", "Email", "Sex", "Birthday", "Address", "Career",
              "CMND", "Nationality", "Province", "District", "Ward", "Username", "ApproveStatus",
              "RegistrationType", "Note", "Avatar", "badgeId", "ResidentStatus"]
APARTMENT_FIELDS = ["block", "floor", "role", "room"]
BLOCK_PERMISSION_FIELDS = ["block", "id"]
AREA_POLICY_FIELDS = ["areaDescription", "areaID", "areaImage", "id"]


def flatten_resident_items(items: DataFrame, item_col: str = "item") -> DataFrame:
    """One typed bronze row per resident item.

    Numbers become ``bigint`` except ``AuthyID``, ``effectiveDate`` and names containing
    ``Time``, which stay text.  ``IsResident``, ``RoomInfo`` and the pending-information
    attributes are not carried: only the exact spellings ``isResident`` and ``roomInfo`` are.
    """
    it = F.col(item_col)

    def a(name: str) -> Column:
        return attr(it, name)

    cols = [unwrap_string(a(n)).alias(n) for n in PLAIN_TEXT]
    cols += [
        unwrap_text(a("CreatedTime")).alias("CreatedTime"),
        unwrap_text(a("ApprovedTime")).alias("ApprovedTime"),
        unwrap_text(a("AuthyID")).alias("AuthyID"),
        unwrap_text(a("Floor")).alias("Floor"),
        unwrap_number(a("FaceIdCount")).alias("FaceIdCount"),
        resolve_mixed_flag(a("SubAccount")).alias("SubAccount"),
        resolve_nullable_text(a("expiredDate")).alias("expiredDate"),
        unwrap_text(a("effectiveDate")).alias("effectiveDate"),
        unwrap_map(a("AppToken"), ["OS", "Token"]).alias("AppToken"),
        unwrap_map(a("OTP"), ["ExpirationTime", "Token"]).alias("OTP"),
        unwrap_string_list(a("FaceID")).alias("FaceID"),
        unwrap_string_list(a("syncFailure")).alias("syncFailure"),
        unwrap_record_list(a("Apartments"), APARTMENT_FIELDS).alias("Apartments"),
        unwrap_record_list(a("blockPermissions"), BLOCK_PERMISSION_FIELDS).alias("blockPermissions"),
        unwrap_record_list(a("areaPolicy"), AREA_POLICY_FIELDS).alias("areaPolicy"),
        unwrap_flag(a("isResident")).alias("isResident"),
        unwrap_string(a("roomInfo")).alias("roomInfo"),
    ]
    return items.select(*cols)


def flatten_pending_resident_items(items: DataFrame, item_col: str = "item") -> DataFrame:
    """Pending change requests: one row per item whose ``pendingInformation`` is a map,
    keyed by the item's ``userId``.  Items with nothing pending give no row."""
    it = F.col(item_col)
    pending = attr(it, "pendingInformation")["M"]
    return (items.filter(pending.isNotNull())
            .select(unwrap_string(attr(it, "userId")).alias("userId"),
                    unwrap_string(attr(it, "pendingInformation.ApproveStatus")).alias("ApproveStatus"),
                    unwrap_record_list(pending.getItem("Apartments"), APARTMENT_FIELDS).alias("Apartments"),
                    F.struct(*[pending.getItem("AppToken")["M"].getItem(f)["S"].alias(f)
                               for f in ["OS", "Token"]]).alias("AppToken"),
                    F.transform(pending.getItem("FaceID")["L"], lambda x: x["S"]).alias("FaceID")))


def attribute_tags(profile: DataFrame) -> dict[str, set[str]]:
    """Attribute -> set of tags, from a tag profile ``(attribute, tag, ...)``.

    The profile has one row per distinct (attribute, tag) pair, so it is bounded by the
    number of attribute names, not by the data, and is small enough to read on the driver.
    """
    tags: dict[str, set[str]] = {}
    for row in profile.select("attribute", "tag").collect():
        tags.setdefault(row["attribute"], set()).add(row["tag"])
    return tags


def coalesce_tags(tag: Column, tags: set[str]) -> Column:
    """The first non-null of a mixed scalar column's ``S`` and ``N`` values, as text."""
    return F.coalesce(*[tag[t] for t in ("S", "N") if t in tags]) if tags & {"S", "N"} else F.lit(None).cast("string")


def unwrap_column(tag: Column, name: str, tags: set[str], text_numbers=(),
                  number_type: str = "bigint") -> Column | None:
    """The conversion a column's tags call for, or None when it must stay as it is.

    Only ``NULL``: null.  ``S`` (with ``NULL``): text.  ``N`` (with ``NULL``): ``number_type``,
    but text for names containing ``Time`` and for ``text_numbers``.  ``S`` and ``N``
    mixed: the present value as text.  ``BOOL`` (with ``NULL``): boolean.  Lists, maps and
    other mixtures are left for the caller.
    """
    scalar = tags - {"NULL"}
    if not scalar:
        return F.lit(None).cast("string")
    if scalar == {"S"}:
        return unwrap_string(tag)
    if scalar == {"N"}:
        if "Time" in name or name in text_numbers:
            return tag["N"]
        return unwrap_number(tag, number_type)
    if scalar == {"S", "N"}:
        return coalesce_tags(tag, scalar)
    if scalar == {"BOOL"}:
        return unwrap_flag(tag)
    return None


def drop_colliding_columns(names, survivors=()) -> list[str]:
    """Names to keep among names that differ only by case.

    For each group of such names exactly one must be listed in ``survivors``; it is kept
    and the others are dropped.  A collision without a named survivor raises.
    """
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(n.lower(), []).append(n)
    keep = []
    for group in groups.values():
        if len(group) == 1:
            keep.append(group[0])
            continue
        chosen = [n for n in group if n in survivors]
        if len(chosen) != 1:
            raise ValueError(f"names differ only by case and no single survivor is named: {sorted(group)}")
        keep.append(chosen[0])
    return [n for n in names if n in keep]


def unwrap_table(items: DataFrame, tags: dict[str, set[str]], survivors=(), exclude=(),
                 text_numbers=(), number_type: str = "bigint", item_col: str = "item") -> DataFrame:
    """One column per attribute of the tag profile, each unwrapped by ``unwrap_column``.

    Attributes in ``exclude`` are skipped; attributes whose tags call for no scalar
    conversion (lists, maps, mixtures with ``BOOL``) keep their tag struct.  Names that
    differ only by case keep the spelling listed in ``survivors``.  The whole table is one
    projection.
    """
    it = F.col(item_col)
    names = drop_colliding_columns(sorted(a for a in tags if a not in exclude), survivors)
    cols = []
    for name in names:
        tag = attr(it, name)
        conv = unwrap_column(tag, name, tags[name], text_numbers, number_type)
        cols.append((tag if conv is None else conv).alias(name))
    return items.select(*cols)
