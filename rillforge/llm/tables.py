"""Table definitions for a corpus directory."""

from rillforge.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
