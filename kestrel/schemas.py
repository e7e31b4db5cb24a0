"""Declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(),
          "double": DoubleType(), "binary": BinaryType(), "timestamp_ntz": TimestampNTZType()}


def struct(spec: str) -> StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


# The 43 columns of a parking-ticket file, in file order, with their declared types.
TICKET_COLUMNS = (
    "SummonsNumber bigint, PlateID string, RegistrationState string, PlateType string, "
    "IssueDate string, ViolationCode int, VehicleBodyType string, VehicleMake string, "
    "IssuingAgency string, StreetCode1 int, StreetCode2 int, StreetCode3 int, "
    "VehicleExpirationDate int, ViolationLocation string, ViolationPrecinct int, "
    "IssuerPrecinct int, IssuerCode bigint, IssuerCommand string, IssuerSquad string, "
    "ViolationTime string, TimeFirstObserved string, ViolationCounty string, "
    "ViolationInFrontOfOrOpposite string, HouseNumber string, StreetName string, "
    "IntersectingStreet string, DateFirstObserved int, LawSection int, SubDivision string, "
    "ViolationLegalCode string, DaysParkingInEffect string, FromHoursInEffect string, "
    "ToHoursInEffect string, VehicleColor string, UnregisteredVehicle string, VehicleYear int, "
    "MeterNumber string, FeetFromCurb int, ViolationPostCode string, ViolationDescription string, "
    "NoStandingorStoppingViolation string, HydrantViolation string, DoubleParkingViolation string"
)
TICKET_SCHEMA = struct(TICKET_COLUMNS)
TICKET_NAMES = [f.name for f in TICKET_SCHEMA.fields]

# The six fields of an order record, in export order.
ORDER_FIELDS = "OrderNumber bigint, OrderDate string, ItemName string, Quantity bigint, ProductPrice double, Totalproducts bigint"
ORDER_SCHEMA = struct(ORDER_FIELDS)
ORDER_NAMES = [f.name for f in ORDER_SCHEMA.fields]

# A message of the order topic, as a broker source delivers it.
MESSAGE_SCHEMA = struct("topic string, partition int, offset bigint, key binary, value binary, "
                        "timestamp timestamp_ntz")

# One mutation of the two-family keyed table.
CELL_LOG_SCHEMA = struct("seq bigint, row_key string, family string, qualifier string, value string, "
                         "op string, ts timestamp_ntz")

# One command on a hash key.
HASH_OPS_SCHEMA = struct("seq bigint, hkey string, field string, op string, value string")

# Raw lines of delimited files.
LINES_SCHEMA = struct("file_name string, line_no bigint, line string")

# Book catalog rows as text, and the typed books table.
BOOK_TEXT_SCHEMA = struct("line_no bigint, title string, author string, year string")
BOOK_SCHEMA = struct("line_no bigint, title string, author string, year int")
