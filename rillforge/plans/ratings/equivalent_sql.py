"""DuckDB SQL equivalents of the rating queries."""

from rillforge.plans.ratings.schema import RATING
from rillforge.plans.sql_fragments import INTEGER_PATTERN, is_blank

LANDING_AUDIT = """
SELECT file_name, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       array_to_string(list(line_text ORDER BY line_no)[:10], chr(10)) AS head
FROM rating_lines GROUP BY file_name"""

_FIELDS = ", ".join(
    f"""CASE WHEN regexp_full_match(parts[{position}], {INTEGER_PATTERN})
        THEN TRY_CAST(parts[{position}] AS {field.dtype}) END AS {field.name}"""
    for position, field in enumerate(RATING, start=1)
)

LOADED_RATINGS = f"""
SELECT {_FIELDS}
FROM (SELECT string_split(line_text, chr(9)) AS parts
      FROM rating_lines WHERE NOT {is_blank("line_text")})"""

EXPORTED_FAVOURITES = f"""
SELECT item_id, avg(rating) AS avg_rating
FROM ({LOADED_RATINGS}) GROUP BY item_id HAVING avg_rating >= 4"""

ITEM_MEANS = """
SELECT item_id, count(rating) AS rating_count, avg(rating) AS avg_rating
FROM ratings GROUP BY item_id"""

TOP_ITEMS = f"""
SELECT row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, item_id NULLS LAST)::INT AS place,
       item_id, avg_rating
FROM ({ITEM_MEANS}) QUALIFY place <= 10"""

CURRENT_FAVOURITES = f"{ITEM_MEANS} HAVING avg_rating >= 4"
