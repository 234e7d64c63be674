import os
import random
from collections import defaultdict

import numpy as np
import pytest

from lakemill.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_is_packed_once(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    odd = ["don't We'LL", "Σας ΟΔΟΣ", "a\x1cb\x85c", "x<|endoftext|>y", "é İstanbul ŉ", "汉字 123 ++", "\x00 null", "a" * 3000]
    texts = [None, "", " \n", *odd] + [" ".join(rng.choices(["Été", "the", "word", "x1,", "übermut's", "(no)"], k=rng.randrange(300))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    got = packing.pack_texts(docs, vocabulary, length=256, windows=4, min_piece=8).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        joined = []
        for start, ids, total in sorted(pieces[i]):
            assert start == len(joined) and total == len(want)
            joined += ids
        assert joined == want
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert 256 - 8 < end <= 256 or end & (end - 1) == 0


def test_empty_table(spark, vocabulary):
    assert packing.pack_texts(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
