"""Whole-document packing: exact tokens, full sequences, few of them."""

import collections
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from courtside.llm import packing, queries
from courtside.llm.tight_packing import TightPacker, pack_tightly

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, tokens string"


def made_up_texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 7)))
    texts = [None, "", " \n", "See <|endoftext|>  x<|endoftext|>", "é <|endof", "text|> no", "a b " * 3000]
    return texts + [" ".join(word() for _ in range(draw.randint(1, 250))) for _ in range(300)]


def test_each_token_is_in_one_gapless_sequence(spark, tmp_path):
    texts = dict(enumerate(made_up_texts()))
    spark.createDataFrame([(k, t, "own") for k, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(FILE)
    ids = {k: plain.encode(t or "", add_special_tokens=False).ids + [2] for k, t in texts.items()}
    rows = queries.tight_sequences(spark, str(tmp_path)).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, expected in ids.items():
        held = sorted(pieces[key], key=lambda r: r.piece)
        assert [r.piece for r in held] == list(range(-(-len(expected) // 1024)))
        assert [r.start for r in held] == [max(len(expected) - 1024 * n, 0) for n in range(len(held), 0, -1)]
        for r in held:
            assert r.ids_crc32 == zlib.crc32(np.array(expected[r.start:r.start + r.length], "<u4").tobytes())
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 1024
    assert len(sequences) == -(-sum(map(len, ids.values())) // 1024)
    first = packing.pack_documents(spark.createDataFrame([(3, texts[3])], "doc_id int, text string"), FILE,
                                   end_id=2, plain_markers=False).first()
    assert first.tokens == np.array(ids[3], "<u4").tobytes()


def test_a_pair_replaces_the_smallest_document():
    packer = TightPacker(10)
    for length in (6, 3, 2, 2):
        packer.add(length, (length,))
    assert [[x for x, in s] for s in packer.sequences()] == [[6, 2, 2], [3]]
    packer.add(7, (7,))
    packer.add(1, (1,))  # one document of 1 is no pair
    assert [[x for x, in s] for s in packer.sequences()] == [[7, 1]]


def test_pieces_that_wait_are_packed_later():
    draw, packer, held = random.Random(1), TightPacker(100), []
    lengths = [draw.randint(1, 99) for _ in range(3000)]
    for length in lengths:
        packer.add(length, (length,))
        if packer.tokens > 5000:
            held += packer.sequences(leave=2500)
    held += packer.sequences()
    assert sorted(x for s in held for x, in s) == sorted(lengths)
    assert all(sum(x for x, in s) <= 100 for s in held) and len(held) <= 1.03 * sum(lengths) / 100


def test_odd_tables(spark):
    assert pack_tightly(spark.createDataFrame([], SCHEMA), FILE).count() == 0
    twice = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (1, None, None)], SCHEMA)
    found = pack_tightly(twice, FILE).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 2), (0, 2), (1, 1)]
