"""Schemas and column lists shared by the resident jobs."""

from pyspark.sql import types as T

# The 37 resident fields kept by the raw layer, in the order the layers store them.
RESIDENT_FIELDS = [
    "userId", "Action", "Address", "Apartments", "ApprovedTime", "Approver", "ApproverEmail",
    "ApproveStatus", "AuthyID", "Avatar", "badgeId", "Birthday", "Career", "CMND", "CMNDNote",
    "CreatedTime", "District", "Email", "FaceID", "FullName", "isAddedUnified",
    "isReceiveNotification", "isStaff", "IssueDate", "IssuePlace", "Nationality", "Note",
    "Password", "Phone", "Province", "reason", "RegistrationType", "ResidenceStatus", "Sex",
    "SubAccount", "Username", "Ward",
]

BOOLEAN_FIELDS = {"isAddedUnified", "isReceiveNotification", "isStaff", "SubAccount"}

APARTMENT = T.StructType([
    T.StructField("block", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("floor", T.StringType()),
    T.StructField("room", T.StringType()),
])


def _field_type(name: str) -> T.DataType:
    if name in BOOLEAN_FIELDS:
        return T.BooleanType()
    if name == "Apartments":
        return T.ArrayType(APARTMENT)
    if name == "FaceID":
        return T.ArrayType(T.StringType())
    return T.StringType()


# Schema of a resident document as change events carry it (the after-image).
RESIDENT_DOCUMENT = T.StructType([T.StructField(n, _field_type(n)) for n in RESIDENT_FIELDS])

# Key column of the layers and the sequence/operation columns bronze adds.
KEY = "id"
SEQ = "timestamp"
OP = "transaction"
# Hidden ordering column of stored layers: the message offset of the winning change,
# -1 for rows from a full load.  Together with SEQ it orders versions of one id.
SEQ_OFFSET = "seq_offset"
# Partition column of stored layers: 0 for a full load, batch id + 1 for streamed batches.
VERSION = "version"

RAW_COLUMNS = [KEY] + RESIDENT_FIELDS
BRONZE_COLUMNS = RAW_COLUMNS + [SEQ, OP]
SILVER_COLUMNS = BRONZE_COLUMNS + ["Age", "age_range"]

# Sequence given to every row of the mid-January 2024 snapshot: 2024-01-15T00:00:00Z in epoch ms.
SNAPSHOT_SEQ = 1705276800000
# Day the silver ages are computed for.
SILVER_AS_OF = "2024-06-30"

# Columns of a message-queue source (Spark's Kafka source layout).
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
