"""Schema and table definitions for film ratings."""

from rillforge.schema import Field, RecordSchema
from rillforge.sources.tables import Table
from rillforge.sources.text_files import LINE_TABLE_DDL

RATING = RecordSchema(
    Field("user_id", "bigint", "user_id"),
    Field("item_id", "bigint", "item_id"),
    Field("rating", "int", "rating"),
    Field("rated_at", "bigint", "timestamp"),
)

RATINGS = Table("ratings", RATING.ddl)
RATING_LINES = Table("rating_lines", LINE_TABLE_DDL)
