from __future__ import annotations

import hashlib
import random

import tiktoken

from tillbook.llm import bpe
from tillbook.llm.common import read_corpus


def test_ids_equal_the_public_encoder(spark, small_dir, scratch_dir):
    vocabulary = bpe.read_vocabulary()
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    texts = [r.text for r in read_corpus(spark, small_dir).limit(100).collect()] + [None, "", " ", "<|endoftext|>", "a" * 50_000]
    for alphabet in ("aabcdethinor", "aeéñ漢字 \n\r\t'1²½Ⅷ!|_\U0001F600\u0085  ", "it's we'll 'S \n"):
        texts += ["".join(rng.choice(alphabet) for _ in range(rng.choice([1, 9, 60, 900]))) for _ in range(150)]
    rows = list(enumerate(texts)) + [(None, "x"), (0, texts[0])]
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int").write.parquet(
        f"{scratch_dir}/documents.parquet")
    found = bpe.encoded_documents(spark, scratch_dir).collect()
    assert len(found) == len(rows)
    for r in found:
        text = "x" if r.doc_id is None else texts[r.doc_id] or ""
        ids = encoder.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest()), text[:80]
