"""Token ids of packed texts against the tokenizers library, and the packing against all subsets."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing


def test_ids_equal_tokenizers_for_any_text(spark):
    # invented texts, with very long white space and the special token's own string among them
    texts = ["", None, "plain words, 12 of them's", " " * 1_000_000, "\n" * 1_000_000 + "end", "a<|endoftext|>b", "é    \x00 漢字", "x " * 5000]
    rows = packing.packed_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [i for r in pieces for i in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_fullest_equals_all_subsets():
    rng = random.Random(4)
    for _ in range(60):
        lengths, room = [rng.randint(1, 12) for _ in range(rng.randint(0, 7))], rng.randint(0, 30)
        chosen = packing.fullest(np.bincount(lengths, minlength=40), room)
        best = max(sum(s) for n in range(len(lengths) + 1) for s in itertools.combinations(lengths, n) if sum(s) <= room)
        assert sum(length * n for length, n in chosen.items()) == best
        assert all(n <= lengths.count(length) for length, n in chosen.items())
