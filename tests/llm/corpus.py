"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

import os
import random

from pyspark.sql.functions import lit

DOCUMENTS = "doc_id bigint, text string"
SYLLABLES = {
    "north": ["ska", "vik", "nor", "hal", "dø", "gren", "ut", "fjor"],
    "south": ["mi", "llo", "za", "quie", "ñe", "pa", "ru", "ción"],
    "east": ["ка", "ло", "ми", "ст", "ов", "жи", "ра", "ный"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00\x00 nul \x00",
    "no\xa0break\u2003em\x85next\x1cfile",
    "İΣ e\u0301 ﬁ ½ 梦😀 a\u200bb",
    "a" * 3000,
]


def words(rng: random.Random, n_words: int, language: str = "north") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "north") -> str:
    return " ".join(words(rng, n_words, language))


def table(spark, rows, schema=DOCUMENTS):
    """Create a DataFrame from `rows` with up to three partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def make_documents(spark, texts):
    return table(spark, enumerate(texts))


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's column names, plus one with a dotted name."""
    return df.withColumns({name: lit("theirs") for name in (*names, "a.b")})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
