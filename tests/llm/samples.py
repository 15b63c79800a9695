"""Helpers for building small test corpora from synthetic text."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from chartlake.frames import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket class digest key known label load new_words numbers path plan rank score shard "
    "spans tokens turn"
).split()


def create_df(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text made of random two- or three-syllable words."""
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu ché ño ßa ör ex".split()

    def make_word(word_id: int) -> str:
        place_values = (1, 20, 400) if word_id >= 400 else (1, 20)
        return "".join(
            syllables[word_id // place_value % 20] for place_value in place_values
        )

    return " ".join(
        map(make_word, random.Random(seed).choices(range(vocabulary), k=num_words))
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` random words in `text` with unique placeholder words."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)
