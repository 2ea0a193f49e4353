"""Aligned tokenisations against a plain comparison of all token ends."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import alignment

# made-up texts: code, several scripts, special tokens' strings, characters that one tokenizer uses itself
TEXTS = [
    None, "", " ", "plain words, and unbelievably long ones", "plain words again: unbelievably", " leading  double   spaces ", "tabs\tand\nlines\r\n\r\n", "naïve café 漢字かな 😀 привет мир",
    "a▁b", "x<|endoftext|>y</s> <s> <unk>", "\x00 nul", "don't we'll I'm 123,456.78", "x" * 3000, " " * 150_000 + "end", "word " * 4000, "def f(a_b):\n        return a_b**2  # ok",
]


def plain(texts):
    """Tokens with ends, groups and links of each text, without windows or memory."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tokens = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_tokens.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = {c: bytes([b]) for b in range(256) for c in [written_byte(b)]}
    found = []
    for text in texts:
        sides = []
        if text:
            encoded = a_tokens.encode(" " + text, add_special_tokens=False)
            sides.append([(i, b"".join(byte_of[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens, strict=True)])
            sides.append([(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]])
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            found.append(([], [], [], []))
            continue
        ends = []
        for side in sides:
            at, own = 0, {}
            for i, token in side:
                at += len(token)
                own[at] = i
            ends.append(own)
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, last = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(own[e]) for e in sorted(own) if last < e <= end) for own in ends) if len(shared) < 3000 else None)
            last = end
        found.append((sides[0], sides[1], groups, [(ends[0][e], ends[1][e]) for e in shared]))
    return found


def written_byte(value):
    """The character by which byte-level BPE writes a byte: printable ones as they are, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(value) if value in printable else chr(256 + [b for b in range(256) if b not in printable].index(value))


def test_groups_links_and_counts_equal_plain_comparison(spark):
    rows = [(k, text, "clashes") for k, text in enumerate(TEXTS)] + [(3, TEXTS[3], "again")]
    aligned = alignment.align_texts(spark.createDataFrame(rows, "doc_id bigint, text string, pairs string"), alignment.Aligner.load(), with_groups=True).checkpoint()
    scored = alignment.score_links(aligned, alignment.link_counts(aligned)).collect()
    want = plain([text for _, text, _ in rows])
    counts = Counter(link for *_, links in want for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    assert len(scored) == len(rows)
    for row in scored:
        a, b, groups, links = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), row.doc_id
        assert row.count_sum == sum(counts[link] for link in links) and row.n_best == sum(counts[link] == best[link[1]] for link in links)
        if None not in groups:
            assert row.groups == ";".join(groups) and row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if groups else "")


def test_no_documents_have_no_links(spark):
    aligned = alignment.align_texts(spark.createDataFrame([], "doc_id bigint, text string"), alignment.Aligner.load())
    assert alignment.score_links(aligned, alignment.link_counts(aligned)).count() == 0
