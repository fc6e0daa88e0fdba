"""Schema and validation rules for disease reports."""

from rillforge.operators.validation import NOT_NEGATIVE, NotBlank, Within
from rillforge.schema import Field, RecordSchema
from rillforge.sources.tables import Table
from rillforge.sources.topics import TopicTable

REPORT = RecordSchema(
    Field("record_id", "bigint", "Record ID"),
    Field("country", "string", "Country"),
    Field("disease", "string", "Disease"),
    Field("disease_class", "string", "Disease Class"),
    Field("report_year", "int", "Report Year"),
    Field("income_per_capita", "double", "Income Per Capita"),
    Field("education_index", "double", "Education Index"),
    Field("doctors_per_1000", "double", "Doctors Per 1000"),
    Field("access_pct", "double", "Access Pct"),
    Field("mortality_rate", "double", "Mortality Rate"),
    Field("dalys", "double", "DALYs"),
)
FACTORS = ("income_per_capita", "education_index", "doctors_per_1000", "access_pct")
# Mortality is a percentage; DALYs (disability-adjusted life years) are healthy life years lost.
OUTCOMES = ("mortality_rate", "dalys")

RULES = {
    "record_id": Within(),
    "country": NotBlank(),
    "disease": NotBlank(),
    "mortality_rate": Within(0, 100),
    "dalys": NOT_NEGATIVE,
}

HEALTH_STATS = Table("health_stats", REPORT.ddl)
HEALTH_MESSAGES = TopicTable("health_messages")
COUNTRIES = Table(
    "countries", "country string, world_region string, income_group string"
)
