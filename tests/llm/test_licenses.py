import random

import pytest

from logvigil.llm.licenses import BASE_PHRASES, Template, find_notices
from logvigil.llm.queries import license_labels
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


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_finds_every_exact_phrase_match(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    templates = (*BASE_PHRASES, Template("echo", "cc cc"), Template("kelvin", "k"))
    rng = random.Random(0)
    fragments = [
        "CC",
        "cc_by",
        "By",
        "all\nRights",
        "reserved.",
        "general public",
        "LICENSE",
        "é",
        "K",
    ]
    rows = [(n, " ".join(rng.choices(fragments, k=n))) for n in range(60)]
    rows += [
        (None, "cc by"),
        (1, "cc by"),
        (70, None),
        (71, "k"),
        (71, "k"),
        (72, "cc\xa0by"),
    ]
    rows += [(73, random_text(1, 200_000) + " cc by" * 20_000)]
    result_rows = find_notices(
        with_conflicting_columns(documents(spark, rows)), templates
    ).collect()

    def build_expected_row(doc_id, text):
        words = tokenise_words(text)
        phrases = [template.words for template in templates]
        matches = [
            (template_index, start)
            for template_index, phrase in enumerate(phrases)
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        return doc_id, len(words), matches

    actual = (
        (*row[:2], [(n.template, n.start) for n in row.notices]) for row in result_rows
    )
    assert sorted_tuples(actual) == sorted_tuples(
        build_expected_row(*row) for row in rows
    )


def test_merges_adjacent_diagonals_into_one_verified_span(spark):
    words = random_text(7, 20).split()
    variants = {
        "verbatim": (words, 1.0),
        "inserted": (words[:6] + ["x"] + words[6:13] + ["y", "z"] + words[13:], 0.85),
        "dropped": (words[:5] + words[6:12] + words[13:], 0.9),
        "changed_ends": (["x"] + words[1:-1] + ["y"], 0.9),
        "too_many_edits": (words[:14] + ["x"] * 6, None),
        "halves_swapped": (words[10:] + words[:10], None),
    }
    rows = [
        (n, f"a b c {' '.join(span)} d e f")
        for n, (span, _) in enumerate(variants.values())
    ]
    result = find_notices(
        documents(spark, rows), [Template("own", " ".join(words), 0.2)]
    )
    for row, (span, similarity) in zip(
        sorted(result.collect()), variants.values(), strict=True
    ):
        expected = (
            [(0, "own", 3, 3 + len(span), pytest.approx(similarity))]
            if similarity
            else []
        )
        assert [tuple(notice) for notice in row.notices] == expected


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert find_notices(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        Template("empty", "...")


def test_license_labels_match_sql_on_sample_corpus(spark, data):
    result = license_labels(spark, data)
    assert_matches_sql(result, "base_license_phrases", data)
    assert "Python" not in physical_plan(result)
    distinct_labels = (
        result.select("base_labels", "labels", "score").distinct().collect()
    )
    expected_subset = {
        ("", "", 0),
        ("", "mit", 1),
        ("", "apache-2.0", 1),
        ("gpl", "gpl,gpl-3.0", 1),
    }
    assert expected_subset < set(distinct_labels)
    assert all(
        set(base.split(",")) <= {"", *labels.split(",")}
        for base, labels, _ in distinct_labels
    )
