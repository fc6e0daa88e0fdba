"""A small synthetic corpus that covers edge cases."""

import random

from rillforge.sources.tables import create_literal_df

NULL_ID_SENTINEL = 2**63 - 1
# Column names that the operators use internally, plus one that needs quoting.
EXTRA_COLUMNS = (
    "key",
    "row",
    "data",
    "digest",
    "size",
    "line",
    "found",
    "values",
    "copies",
    "a.b",
)

_SYLLABLES = "an er in on th ré ou ing es ñu ble sh tion al um ko vi za".split()


def generate_text(rng, num_words):
    """Generate random sentences, some followed by a line break."""
    tokens = []
    for index in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choice([". ", ".\n"]) if index % 13 == 12 else " "
        tokens.append((word.capitalize() if index % 13 == 0 else word) + separator)
    return "".join(tokens).strip()


def replace_random_words(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1).lower()
    return " ".join(words)


def make_edge_case_rows():
    """Build (id, text, source) rows with exact and near duplicates, shared passages, nulls and repeats."""
    rng = random.Random(7)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(60)]
    template = generate_text(rng, 160)
    passage = generate_text(rng, 60)
    texts += [replace_random_words(rng, template, rng.randint(0, 6)) for _ in range(40)]
    texts += [
        f"{generate_text(rng, rng.randint(1, 30))} {passage} {generate_text(rng, 3)}"
        for _ in range(15)
    ]
    texts += [texts[3]] * 25 + [
        texts[4].replace(" ", " \t\x0b"),
        f" {texts[4]}",
        texts[5].upper(),
    ]
    texts += [
        None,
        "",
        " ",
        "\n\n",
        "\r\x0c",
        "a",
        "A",
        "a b",
        "a\xa0b",
        "\0",
        "日本語 😀" * 30,
    ]
    long_text = generate_text(rng, 12_000)
    texts += [
        long_text,
        f"x {long_text[40_000:]}",
        "a" * 9_000,
        "a" * 300 + "b",
        "ab " * 700,
        "ab " * 90,
    ]
    rng.shuffle(texts)
    sources = ["web", "web", "web", "books", "Zines", "é", None]
    rows = [
        (3 * index - 30, text, rng.choice(sources)) for index, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:3],
        (None, template, "web"),
        (None, generate_text(rng, 20), None),
        (None, None, None),
        (rows[9][0], f"{passage} under a reused id", "books"),
    ]


def make_documents_df(spark, rows):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    docs_df = create_literal_df(
        spark, rows, "doc_id bigint, text string, source string"
    )
    return docs_df.selectExpr("*", *(f"'mine' as `{name}`" for name in EXTRA_COLUMNS))


def make_rows_from_texts(texts):
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def rank(doc_id):
    return NULL_ID_SENTINEL if doc_id is None else doc_id


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def preserves_extra_columns(rows):
    return all(row[name] == "mine" for row in rows for name in EXTRA_COLUMNS)


def components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for a, b in edges:
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]
