"""Schemas, validation rules and batch file settings for traffic observations."""

from rillforge.operators.validation import FLAG, NOT_NEGATIVE, OneOf, Within
from rillforge.schema import Field, RecordSchema
from rillforge.sources.tables import Table
from rillforge.sources.topics import TopicTable

OBSERVATION = RecordSchema(
    Field("city", "string", "City"),
    Field("vehicle_type", "string", "Vehicle Type"),
    Field("weather", "string", "Weather"),
    Field("economic_condition", "string", "Economic Condition"),
    Field("day_of_week", "string", "Day Of Week"),
    Field("hour_of_day", "int", "Hour Of Day"),
    Field("speed", "double", "Speed"),
    Field("is_peak_hour", "int", "Is Peak Hour"),
    Field("random_event_occurred", "int", "Random Event Occurred"),
    Field("energy_consumption", "double", "Energy Consumption"),
    Field("traffic_density", "double", "Traffic Density"),
)
NUMBERED_OBSERVATION = RecordSchema(Field("row_no", "bigint", "Row No"), *OBSERVATION)
CATEGORIES = OBSERVATION.text_names
MEASURES = OBSERVATION.numeric_names

# Validation rules matching the values that the traffic input form accepts.
RULES = {
    "city": OneOf(
        ("Varnoth", "Quillmere", "Ostrelle", "Brénvik", "Tesk Harbor", "Yarrowgate")
    ),
    "vehicle_type": OneOf(("Pod", "Shuttle", "Cargo Glider", "Trike")),
    "weather": OneOf(("Fair", "Drizzle", "Dust Haze", "Sleet", "Gale")),
    "economic_condition": OneOf(("Steady", "Upswing", "Slump")),
    "day_of_week": OneOf(
        ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
    ),
    "hour_of_day": Within(0, 23),
    "speed": NOT_NEGATIVE,
    "is_peak_hour": FLAG,
    "random_event_occurred": FLAG,
    "energy_consumption": NOT_NEGATIVE,
    "traffic_density": NOT_NEGATIVE,
}

BATCH_SIZE = 100_000
BATCH_PREFIX = "traffic_batch"

TRAFFIC = Table("traffic", NUMBERED_OBSERVATION.ddl)
TRAFFIC_MESSAGES = TopicTable("traffic_messages")
