import random
from itertools import pairwise

import pyarrow as pa
import pytest

from logvigil.llm import blocks, repeats
from logvigil.llm.arrays import to_text_buffer
from logvigil.llm.prefix_free import (
    context_length,
    extract_padded_ranges,
    order_suffixes,
    parse_phrases,
)
from logvigil.llm.queries import repeated_passages
from logvigil.llm.repeats import mark_repeats, remove_repeats
from logvigil.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def make_overlapping_texts(seed, count):
    """Texts sewn from overlapping cuts of a few sources, some of them periodic."""
    dice = random.Random(seed)
    sources = [random_text(seed, 150), "a" * 300, "ab\0" * 100, "\0" * 200]
    sources.append("".join(dice.choices("xy", k=900)))

    def patch():
        source = dice.choice(sources)
        return source[dice.randrange(len(source)) :][: dice.randint(1, 110)]

    return ["".join(patch() for _ in range(dice.randint(0, 5))) for _ in range(count)]


def brute_force_repeats(rows, depth):
    def windows(text):
        raw = (text or "").encode()
        return enumerate(raw[at : at + depth] for at in range(len(raw) - depth + 1))

    first = {}
    for doc_id, text in rows:
        for _, window in windows(text) if doc_id is not None else ():
            first[window] = min(first.get(window, doc_id), doc_id)
    for doc_id, text in rows:
        spans = []
        for at, window in windows(text) if doc_id is not None else ():
            if first[window] < doc_id:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= at else at, at + depth)
                )
        yield doc_id, text, spans


def collect_repeat_spans(docs, *settings):
    found = mark_repeats(docs, *settings).collect()
    return sorted_tuples(
        (row.doc_id, row.text, [tuple(s) for s in spans]) for row, spans in found
    )


@pytest.mark.parametrize("depth", [8, 9, 21, 50, 51])
def test_dictionary_and_parse_give_the_order_of_all_windows(depth):
    texts = [text.encode() for text in make_overlapping_texts(depth, 60)]
    laid_out = to_text_buffer(pa.array(texts))
    phrases = parse_phrases(laid_out, depth)
    sizes = phrases.windows + depth - 1
    contexts = extract_padded_ranges(
        laid_out.data, phrases.start, sizes, context_length(depth)
    )
    order = order_suffixes(contexts, phrases.lead, phrases.windows, depth)
    starts = phrases.start[order.phrase] + order.offset
    windows = [laid_out.data[at : at + depth].tobytes() for at in starts]
    assert windows == sorted(
        t[at : at + depth] for t in texts for at in range(len(t) - depth + 1)
    )
    assert order.differs.tolist() == [a != b for a, b in pairwise([None, *windows])]


@pytest.mark.parametrize("depth, crowd", [(50, 10_000), (50, 3), (13, 20)])
def test_spans_equal_brute_force(spark, depth, crowd):
    texts = make_overlapping_texts(crowd, 300)
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    rows += [
        rows[5],
        (rows[6][0], texts[7]),
        (None, texts[8]),
        (600, None),
        (2**63 - 1, texts[9]),
    ]
    assert collect_repeat_spans(documents(spark, rows), depth, crowd) == sorted_tuples(
        brute_force_repeats(rows, depth)
    )


def test_cutting_the_work_finer_changes_nothing(spark, setting, monkeypatch):
    setting(BROADCAST_LIMIT_SETTING, "0")
    limits = dict(_BATCH_BYTES=130, _PHRASES_PER_FOLD=40, _PHRASES_PER_SORT=9)
    limits |= dict(_SCREENED_BYTES_PER_SHARD=2_000, _SORTED_BYTES_PER_SHARD=1_500)
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    monkeypatch.setattr(blocks, "_HELD_BYTES", 900)
    monkeypatch.setattr(blocks, "_FAN_OUT", 2)
    rows = list(enumerate(make_overlapping_texts(4, 120)))[::-1]
    assert collect_repeat_spans(documents(spark, rows), 50, 30) == sorted_tuples(
        brute_force_repeats(rows, 50)
    )


def test_very_long_texts(spark):
    long = random_text(1, 400_000)
    rows = [(1, long), (2, f"[{long}]"), (3, "z" * 3_000_000), (4, "z" * 2_500_000)]
    found = mark_repeats(documents(spark, rows)).select("row.doc_id", "spans").collect()
    assert dict(found) == {
        1: [],
        2: [(1, 1 + len(long.encode()))],
        3: [],
        4: [(0, 2_500_000)],
    }


def test_removal_keeps_whole_characters_and_all_columns(spark):
    passage = random_text(1, 20)
    rows = [
        (1, f"é{passage}ä"),
        (2, f"<ũ{passage}ñ>"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "ä"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    left = remove_repeats(docs)
    assert left.columns == docs.columns
    expected = {1: rows[0][1], 2: "<>", 4: None, 5: "", 6: "ä"}
    assert dict(left.select("doc_id", "text").collect()) == expected


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_the_sample_corpus(spark, tiny_data):
    assert_matches_sql(
        repeated_passages(spark, tiny_data), "repeated_passages", tiny_data
    )
