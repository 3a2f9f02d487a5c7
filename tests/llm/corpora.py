"""Synthetic test documents: generated prose, edge cases and deliberately corrupted text."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillbook.operators.relations import create_small_df
from tillbook.plain_sql import statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's THEY'RE 'll isn't,it? 3.14 1,000 e.g. ... !!",
    "aaaaaaa abababab oooooooooooo",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "Cafe\u0301 ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ ﬁn Å \u0301mark é \u0301 한국어 \u1112\u1161\u11ab",
    "漢字かな交じり文 🌿👩\u200d👩\u200d👧 ٣٤ ½ \U0001e900\U00010d50",
    "a\u00a0 b\u0085 c\u2028 d\u3000 e\x1c f\x0b g\u200b h\x00 i\ufeff  \n  j ",
]

# Column names that the operators use for outputs or intermediate results.
CONFLICTING_COLUMNS = (
    "row score statistics label found line line_no rest bucket keys size removed near removed_lines members "
    "component_id kept leaking_id window position tokens block shard slot cell place before token_ids partition rank"
).split()


def prose(seed, words=60):
    """Generate sentences of random pseudo-words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel no pi dar eth un gro fi ba zu".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )


def documents(spark, texts):
    """Create a DataFrame from (doc_id, text) pairs or plain texts, which use their zero-based index as the id."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return create_small_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add all ``CONFLICTING_COLUMNS`` to the DataFrame."""
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def sample(data_dir, table, *columns):
    """Read the given columns of a sample table as Python lists."""
    return list(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )


def run_reference_query(name, **tables):
    """Run the named reference SQL query in DuckDB against the given Arrow tables."""
    with duckdb.connect() as connection:
        for table_name, table in tables.items():
            connection.register(table_name, table)
        return connection.sql(statement(name)).to_arrow_table()
