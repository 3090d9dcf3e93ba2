import pytest

from logvigil.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    signature_lengths,
)
from logvigil.llm.queries import benchmark_leaks
from logvigil.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import physical_plan
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    tokenise_words,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def brute_force_contamination(rows, items):
    def get_shingles(text):
        words = tokenise_words(text)
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    shingled_items = [
        (item_id, get_shingles(text))
        for item_id, text in set(items)
        if get_shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        for item_id, item in shingled_items:
            if 5 * len(item & doc_shingles) >= 4 * len(item):
                yield doc_id, item_id, len(item), len(item & doc_shingles), len(
                    item & doc_shingles
                ) / len(item)


def test_detects_contamination_across_document_sizes(spark):
    items = [(n, random_text(n, 54 + 25 * n)) for n in range(4)]
    rows = []
    for n in range(120):
        words = items[n % 4][1].split()
        threshold_length = 4 + (len(words) - 4) * 4 // 5
        prefix = " ".join(words[: threshold_length + n % 3 - 1])
        rows.append((n, f"{random_text(100 + n, int(1.1**n))} {prefix}"))
    expected = sorted_tuples(brute_force_contamination(rows, items))
    matches = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert len(expected) == 80 and sorted_tuples(matches.collect()) == expected


def test_longer_items_need_shorter_signatures():
    assert signature_lengths(1, 1e-6)[40] == 1024
    assert signature_lengths(40, 1e-6)[40] == 300


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_handles_edge_case_rows_and_boilerplate(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    boilerplate = "Which one of the following statements is the most accurate"
    items = [(n, f"{boilerplate} {random_text(n, n)}") for n in range(12)]
    items += [
        items[9],
        (None, random_text(50, 5)),
        (20, None),
        (21, ""),
        (22, "far too short"),
    ]
    leak = f"so: {items[9][1]}!"
    rows = [
        (1, leak),
        (1, leak),
        (1, "clean text under the same id"),
        (None, leak),
        (2, None),
    ]
    rows += [
        (3, ""),
        (4, "far too short"),
        (5, random_text(50, 9)),
        (6, boilerplate.upper()),
        (7, boilerplate[:30]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    matches = find_contamination(docs, benchmark(spark, items))
    assert sorted_tuples(matches.collect()) == sorted_tuples(
        brute_force_contamination(rows, items)
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in clean_docs.collect()) == [1, 2, 3, 4, 7]


def test_handles_empty_tables(spark):
    rows = [(1, random_text(1, 30))]
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0


def test_benchmark_leaks_match_sql_on_sample_corpus(spark, data):
    result = benchmark_leaks(spark, data)
    assert_matches_sql(result, "benchmark_leaks", data)
    assert "Python" not in physical_plan(result)
