"""Test per-word tokenization against full-text tokenization. All texts are synthetic."""

import random

import numpy as np

from panewise.llm import queries
from tests.llm.corpus import make_documents_df

TEXT_FRAGMENTS = [
    *"  \n\t\r\xa0\u2003\u3000\x00'.!€é😀語7",
    "'s",
    "'ll",
    "word",
    " word",
    " Él",
    "12",
]


def test_token_ids_match_full_text_encoding_for_mixed_whitespace_and_symbols(spark):
    rng = random.Random(3)
    tokenizer = queries.read_tokenizer()
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(5000)
        ),
    ]
    encoded_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text")
    )
    actual = {
        doc_id: np.frombuffer(ids, "<u2").tolist()
        for doc_id, ids in encoded_df.collect()
    }
    reference_encode = tokenizer.encoding().encode_ordinary
    eot_id = tokenizer.end_of_text
    assert actual == {
        doc_id: [*reference_encode(text or ""), eot_id]
        for doc_id, text in enumerate(texts)
    }
