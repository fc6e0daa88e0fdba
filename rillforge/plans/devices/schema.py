"""Schema, validation rules and batch file format for smart-home readings."""

from rillforge.operators.batch_files import BatchFormat
from rillforge.operators.validation import FLAG, NOT_NEGATIVE, OneOf, Within
from rillforge.schema import Field, RecordSchema
from rillforge.sources.tables import Table
from rillforge.sources.text_files import LINE_TABLE_DDL
from rillforge.sources.topics import TopicTable

DEVICE = RecordSchema(
    Field("user_id", "bigint", "UserID"),
    Field("device_type", "string", "DeviceType"),
    Field("usage_hours_per_day", "double", "UsageHoursPerDay"),
    Field("energy_consumption", "double", "EnergyConsumption"),
    Field("user_preferences", "int", "UserPreferences"),
    Field("device_age_months", "int", "DeviceAgeMonths"),
    Field("malfunction_incidents", "int", "MalfunctionIncidents"),
    Field("smart_home_efficiency", "int", "SmartHomeEfficiency"),
)
REQUEST_FIELDS = DEVICE.without("user_id", "smart_home_efficiency")
MEASURES = REQUEST_FIELDS.numeric_names

# Reports treat the 0/1 preference as categorical, counting its values instead of averaging them.
REPORTED_CATEGORIES = ("device_type", "user_preferences")
REPORTED_MEASURES = REQUEST_FIELDS.without(*REPORTED_CATEGORIES).names

# Validation rules matching the device input form.
RULES = {
    "device_type": OneOf(
        ("Lamp Array", "Heat Dial", "Voice Hub", "Door Cam", "Alarm Panel")
    ),
    "usage_hours_per_day": Within(0, 24),
    "energy_consumption": NOT_NEGATIVE,
    "user_preferences": FLAG,
    "device_age_months": Within(0, 60),
    "malfunction_incidents": NOT_NEGATIVE,
    "smart_home_efficiency": FLAG,
}

BATCH_SIZE = 1_000
BATCH_FORMAT = BatchFormat(
    "device_batch", DEVICE.without("user_id"), ignored=("UserID",)
)

DEVICES = Table("devices", f"row_no bigint, {DEVICE.ddl}")
DEVICE_MESSAGES = TopicTable("device_messages")
DEVICE_BATCH_LINES = Table("device_batch_lines", LINE_TABLE_DDL)
SEGMENT_NOTES = Table("segment_notes", "segment_no bigint, description string")
