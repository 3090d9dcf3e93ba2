"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb

from logvigil.llm.queries import load_sql_definition

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key spans score variant class_id rows items shard slot file size block".split()


def random_text(seed, num_words):
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzäñ語"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows):
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS), "1 AS `a.b`"
    )


def tokenise_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def sorted_tuples(rows):
    return sorted((tuple(row) for row in rows), key=repr)


def assert_matches_sql(result, name, folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(load_sql_definition(name)).to_arrow_table()
    actual = result.select(expected.column_names).toArrow()
    assert expected.num_rows and actual.schema.types == expected.schema.types
    assert sorted_tuples(zip(*actual.to_pydict().values())) == sorted_tuples(
        zip(*expected.to_pydict().values())
    )
