"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from tests.support.tables import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = ["ba", "ké", "lo", "mi", "nu", "ör", "pa", "ri", "sto", "te", "vu", "語"]
_rng = random.Random(0)
VOCABULARY = sorted(
    {"".join(_rng.choices(_SYLLABLES, k=_rng.randint(1, 5))) for _ in range(3000)},
    key=len,
)
_WEIGHTS = [1 / (rank + 10) for rank in range(len(VOCABULARY))]


def words(rng: random.Random, num_words: int) -> list[str]:
    return rng.choices(VOCABULARY, _WEIGHTS, k=num_words)


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences totalling about `num_words` words."""
    sentences = [
        " ".join(words(rng, rng.randint(6, 14))).capitalize()
        for _ in range(max(num_words // 10, 1))
    ]
    return ". ".join(sentences) + "."


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_overlapping_documents(seed: int, num_base_docs: int = 60) -> list[tuple]:
    """Generate rows with duplicate texts, shared passages, repetition, unusual whitespace, nulls and duplicate rows."""
    rng = random.Random(seed)
    passages = [prose(rng, size) for size in (10, 20, 40, 60, 200)]
    texts = []
    for _ in range(num_base_docs):
        parts = [
            rng.choice(passages) if rng.random() < 0.3 else prose(rng, 30)
            for _ in range(rng.randint(1, 4))
        ]
        texts.append(rng.choice([" ", "\n", " \t\r\n", " ", ""]).join(parts))
    texts += [
        texts[3],
        texts[3],
        texts[5][40:],
        texts[7][:-25],
        " " + texts[9].replace(" ", "\x0b "),
    ]
    texts += [
        None,
        "",
        " \n",
        "la " * 900,
        "la " * 40,
        "a" * 700,
        "a" * 50,
        "a" * 49,
        "\x00é" * 60,
        "\x00è" * 60,
    ]
    texts += [prose(rng, 6000) + " " + passages[4]]
    doc_ids = rng.sample(range(-50, 500), len(texts))
    rows = list(zip(doc_ids, texts))
    return rows + [
        rows[11],
        (doc_ids[12], texts[13]),
        (None, texts[14]),
        (None, prose(rng, 50)),
    ]


def make_docs_with_conflicting_columns(spark, *column_names: str):
    """Create two documents with the given extra columns, plus two columns that operators must pass through."""
    schema = ", ".join(
        [
            DOCUMENTS_SCHEMA,
            *(f"{name} string" for name in column_names),
            "`odd.name` array<int>, _0 date",
        ]
    )
    return create_df(
        spark,
        schema,
        [(n, f"text number {n}", *column_names, [n], None) for n in (1, 2)],
    )


def sort_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def write_tables(spark, output_dir, **tables: tuple[str, list]) -> str:
    """Write each table, given as (schema, rows), to Parquet under `output_dir` and return that path."""
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)
