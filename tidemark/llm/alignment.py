"""Alignment of two tokenisations of each text: byte-level BPE (A) and SentencePiece BPE (B).

Both tokenise the whole text. Where one token of each begins at the same byte with
a space, an end is certainly shared; these anchors split the text into windows of
mostly one word. The same windows come again and again, so the alignment of a
window is remembered by its ids. Within a window, bytes at which a token of each
ends together close a group, and the last tokens of a group are linked.

Two linked tokens end with the same bytes, so one is a suffix of the other. The
number of different links is therefore limited by the bytes of both vocabularies,
whatever the size of the corpus, and a table of their counts fits into every task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import lists
from tidemark.llm.byte_bpe import ByteBpe, tokenizer_file
from tidemark.session import prepare, run_dir

REMEMBERED = 1 << 18  # windows that a task remembers
SHORT = 64  # tokens in a remembered window, at most
PAIR = "a * 65536L + b"  # a link's ids as one number

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


def groups(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> tuple[str, tuple[int, ...]]:
    """The groups of two token sequences with equal bytes, written as text, and the links as numbers.

    ``a1,a2|b1;a3|b2,b3`` are two groups. Sizes are the bytes of each token id.
    """
    if len(a) == len(b) == 1:
        return f"{a[0]}|{b[0]}", (a[0] * 65536 + b[0],)
    texts, links = [], []
    i = j = 0
    while i < len(a):
        first_i, first_j = i, j
        ahead = size_a[a[i]] - size_b[b[j]]
        while ahead:
            if ahead < 0:
                i += 1
                ahead += size_a[a[i]]
            else:
                j += 1
                ahead -= size_b[b[j]]
        links.append(a[i] * 65536 + b[j])
        i, j = i + 1, j + 1
        left = a[first_i] if i == first_i + 1 else ",".join(map(str, a[first_i:i]))
        right = b[first_j] if j == first_j + 1 else ",".join(map(str, b[first_j:j]))
        texts.append(f"{left}|{right}")
    return ";".join(texts), tuple(links)


@dataclass
class Aligner:
    """Aligns texts; the tokenizers load when the first one comes."""

    bpe: ByteBpe
    model: bytes
    known: dict[tuple[bytes, bytes], tuple[str, tuple[int, ...]]] = field(default_factory=dict, repr=False)
    _pieces: sentencepiece.SentencePieceProcessor | None = field(default=None, repr=False)

    @classmethod
    def load(cls, folder: str | None = None) -> Aligner:
        return cls(ByteBpe.load(folder, special=False), tokenizer_file("piece_bpe_32k.model", folder))

    def _load(self) -> None:
        self._pieces = pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self._bytes_a = [token for token, _ in sorted(self.bpe.ranks.items(), key=lambda item: item[1])]
        self._bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self._sizes = [list(map(len, table)) for table in (self._bytes_a, self._bytes_b)]
        self._spaced = [np.array([token[:1] == b" " for token in table]) for table in (self._bytes_a, self._bytes_b)]
        self._lengths = [np.array(sizes) for sizes in self._sizes]

    def align(self, text: str) -> tuple[int, int, str, list[int]]:
        """Number of A and B tokens, groups as text and links; nothing if a tokenizer changes the text."""
        if not text:
            return 0, 0, "", []
        if self._pieces is None:
            self._load()
        a, list_b = self.bpe.encode(" " + text), self._pieces.encode(text)
        list_a, b, whole = a.tolist(), np.array(list_b, np.uint32), b" " + text.encode()
        if any(b"".join(map(table.__getitem__, ids)) != whole for table, ids in ((self._bytes_a, list_a), (self._bytes_b, list_b))):
            return 0, 0, "", []
        begins = [np.cumsum(lengths[ids]) - lengths[ids] for lengths, ids in zip(self._lengths, (a, b), strict=True)]
        anchors = np.intersect1d(*(begin[spaced[ids]] for begin, spaced, ids in zip(begins, self._spaced, (a, b), strict=True)), assume_unique=True)
        cuts_a, cuts_b = ([*np.searchsorted(begin, anchors).tolist(), len(begin)] for begin in begins)
        data_a, data_b, texts, links, known = a.tobytes(), b.tobytes(), [], [], self.known
        for first_a, last_a, first_b, last_b in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False):
            key = data_a[4 * first_a : 4 * last_a], data_b[4 * first_b : 4 * last_b]
            window = known.get(key)
            if window is None:
                window = groups(list_a[first_a:last_a], list_b[first_b:last_b], *self._sizes)
                if last_a - first_a <= SHORT:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[key] = window
            texts.append(window[0])
            links += window[1]
        return len(a), len(b), ";".join(texts), links


def align_texts(documents: DataFrame, aligner: Aligner, with_groups: bool = False) -> DataFrame:
    """Both tokenisations of each text, aligned.

    Returns ``doc_id``, the number of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``groups_sha256`` (a digest of the groups; empty without tokens), the
    different links as ``pairs`` (A id times 65536 plus B id) and how many ``times``
    the text has each; ``groups`` itself if asked for. Strings of special tokens are
    ordinary text. Texts that are null, empty or not kept exactly by both tokenizers
    have no tokens: their numbers are 0. Other columns are ignored; rows with equal
    ``doc_id`` stay separate.
    """
    shared = documents.sparkSession.sparkContext.broadcast(aligner)
    names = [part.split()[0] for part in ALIGNED.split(", ")] + ["groups"] * with_groups

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = shared.value.align
        for batch in batches:
            rows, codes, times = [], [], []
            for text in batch.column("text"):
                n_a, n_b, found, links = align(text.as_py())
                rows.append((n_a, n_b, found.count("|"), len(links), hashlib.sha256(found.encode()).hexdigest() if found else "", found if with_groups else None))
                own, counts = np.unique(np.array(links, np.int64), return_counts=True)
                codes.append(own)
                times.append(counts.astype(np.int32))
            if rows:
                *numbers, digests, texts = zip(*rows, strict=True)
                bounds = np.r_[0, np.cumsum([len(x) for x in codes])]
                columns = [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in numbers), pa.array(digests), lists(np.concatenate(codes), bounds), lists(np.concatenate(times), bounds)]
                yield pa.RecordBatch.from_arrays([*columns, *[pa.array(texts, pa.string())] * with_groups], names=names)

    return documents.select("doc_id", "text").mapInArrow(aligned, ALIGNED + ", groups string" * with_groups)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often the corpus links each A id with each B id: ``a``, ``b``, ``links``, and whether it is ``best`` for ``b``.

    The table says which tokens of A stand for a token of B. Ties are all best.
    """
    each = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("_link")).groupBy(F.col("_link.pairs").alias("pair")).agg(F.sum("_link.times").alias("links"))
    table = each.select((F.col("pair") / 65536).cast("int").alias("a"), (F.col("pair") % 65536).cast("int").alias("b"), "links")
    most = table.groupBy("b").agg(F.max("links").alias("_most"))
    return table.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("_most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are best for their B id, and ``count_sum``, the corpus-wide counts of its links added up.

    ``counts`` comes from ``link_counts`` of a corpus with these texts.
    """
    found = counts.select(F.expr(PAIR).alias("pair"), "links", "best").toPandas().sort_values("pair")  # limited by the vocabularies, see above
    shared = aligned.sparkSession.sparkContext.broadcast([found[c].to_numpy() for c in ("pair", "links", "best")])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = shared.value
        for batch in batches:
            at = np.searchsorted(pair, batch.column("pairs").flatten().to_numpy())
            times = batch.column("times").flatten().to_numpy().astype(np.int64)
            bounds = np.r_[0, np.cumsum(batch.column("pairs").value_lengths().to_numpy())]
            sums = [np.r_[0, np.cumsum(times * weight[at])] for weight in (best, links)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x[bounds[1:]] - x[bounds[:-1]], pa.int64()) for x in sums)], names=[*batch.schema.names, "n_best", "count_sum"])

    schema = T.StructType([*aligned.schema, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.mapInArrow(scored, schema)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens of both tokenizers, aligned, with digests of the groups and corpus-wide counts of the links."""
    path = run_dir(prepare(spark), "alignment")
    align_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), Aligner.load()).write.parquet(path)
    aligned = spark.read.parquet(path)
    return score_links(aligned, link_counts(aligned)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
