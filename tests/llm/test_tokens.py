import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logvigil.llm.queries import token_counts
from logvigil.llm.tokens import DEFAULT_TOKENIZER, Encoder, count_tokens
from tests.helpers import physical_plan
from tests.llm.corpora import (
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0 ᠎ ​ 　",
    *(
        "  ",
        "\n\n",
        " ",
        " ",
        "a",
        "the",
        "'s",
        "'",
        "ll",
        "42",
        ".",
        "à",
        "é",
        "語",
        "😀",
    ),
    "<|endoftext|>",
]


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", [DEFAULT_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("batch_bytes, memo_bytes", [(97, 2_000), (2**20, 2**20)])
def test_splitting_preserves_token_ids(name, batch_bytes, memo_bytes):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3_000)
    ]
    texts += [None, "", "x" * 5_000, " " * 700, random_text(1, 3_000), None]
    encoder = Encoder(tokenizer_path(name), batch_bytes, memo_bytes)
    ids, counts = encoder.ids(pa.array(texts))
    ids_by_text = np.split(ids, counts.cumsum()[:-1])
    assert [token_ids.tolist() for token_ids in ids_by_text] == reference_token_ids(
        texts, name
    )
    assert (encoder.lengths(pa.array(texts)[7:]) == counts[7:]).all()


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # Deliberately corrupted text.
    invalid_utf8 = pa.array([b"ab\xff cd \xc3"]).view(pa.string())
    ids, _ = Encoder(tokenizer_path()).ids(invalid_utf8)
    assert [ids.tolist()] == reference_token_ids(["ab� cd �"])


def test_counts_tokens_for_every_row_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "héllo"),
        (3, "a b"),
        (3, "a b"),
        (4, random_text(1, 100_000)),
    ]
    counts = count_tokens(with_conflicting_columns(documents(spark, rows)))
    expected = zip(rows, reference_token_ids(text for _, text in rows))
    assert sorted_tuples(counts.collect()) == sorted_tuples(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in expected
    )
    assert "Exchange" not in physical_plan(counts)
    assert count_tokens(documents(spark, [])).count() == 0


def test_sample_corpus_matches_reference_tokenizer(spark, tiny_data):
    docs = spark.read.parquet(f"{tiny_data}/documents.parquet")
    counts = token_counts(spark, tiny_data).join(docs, "doc_id").toPandas()
    assert list(counts.n_tokens) == [
        len(ids) for ids in reference_token_ids(counts.text)
    ]
    assert (counts.over_limit == (counts.n_tokens > 512)).all()
