"""Packed sequences hold every token of every document once, next to related documents."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np

from trellis.llm.packing import END, pack_documents, pack_shard

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_piece(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    rng = random.Random(1)
    some = ["Hello,", "don't", "WORLD", "été", "x1y22", "<|endoftext|>", "<|EndOfText|>", "a<|endoftext|>B<|startoftext|>", "\x01", "a\x01b", "日本語", "é", " z", "!!", "ΣΑΣ"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 400))) for _ in range(80)] + [None, "", " \n\t", "word " * 30000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int").repartition(3)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, FILE).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END]
        end = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == end and r.doc_tokens == len(ids)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:end], "<u4").tobytes())
        assert end == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_neighbours_share_windows():
    topics = [np.arange(t * 50, t * 50 + 50, dtype=np.uint64) for t in range(4)]
    rng = np.random.default_rng(2)
    terms = [rng.choice(topics[i % 4], 40) for i in range(64)]
    windows = defaultdict(set)
    for doc, _, _, sequence, _ in pack_shard(np.full(64, 40), terms, 256):
        windows[sequence].add(doc % 4)
    assert sum(len(t) == 1 for t in windows.values()) >= len(windows) - 5
