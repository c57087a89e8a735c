"""Builders for small test corpora. All texts, including the malformed ones, are synthetic."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession

from farelake.schemas import LONG, STRING, struct_of
from tests import rows

DOCUMENT_SCHEMA = struct_of(doc_id=LONG, text=STRING)

SYLLABLES = (
    "th er on an re he in ed nd ha at en es or nt ea ti st ing ly ble wh ou sh".split()
)
STOP_WORDS = "the of and to in is that for it with".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "Two words",
    "It's we've I'LL 'quoted' don't. 12345, 3.14;x1y2",
    "gaps   between \n\n  words \u00a0 and\u2003 \u0085 wide\u3000 ones  ",
    "Café, cafe\u0301. ×. İstanbul ΟΔΟΣ Straße",
    "日本語 \U0001f695\U0001f468\u200d\U0001f469 Привет",
    "nul \x00 bell \x07 \x1c \ufeff \ufffd",
    "before <|endoftext|> after<|startoftext|>",
    "a" * 5000,
]


def generate_prose(
    num_words: int, seed: object, syllables=SYLLABLES, small_words=STOP_WORDS
) -> str:
    """Generate a seeded mix of pseudo-words and stop words, with one sentence per line."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(small_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 11 + [".\n"]) for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None] | Mapping) -> DataFrame:
    """Create a documents DataFrame, using mapping keys as IDs or else numbering texts from 0."""
    return create_documents_with_ids(
        spark, texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    )


def create_documents_with_ids(
    spark: SparkSession, pairs: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs. Nulls and duplicates are allowed."""
    return rows.frame(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs],
        DOCUMENT_SCHEMA,
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by `doc_id`, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
