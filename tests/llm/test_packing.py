import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxline.llm import packing, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, pieces, length):
    """Every id lies in one piece, sequences have no gaps and need no padding."""
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted((str(k), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for k, t in docs)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids
        by_doc[p.doc_id, p.doc_tokens].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    joined = []
    for (key, tokens), parts in by_doc.items():
        parts.sort(key=lambda x: x[0])
        copies = sum(len(ids) for _, ids in parts) // tokens
        if copies == 1:
            assert [start for start, _ in parts] == np.cumsum([0] + [len(ids) for _, ids in parts[:-1]]).tolist()
            joined.append((str(key), [i for _, ids in parts for i in ids]))
        else:
            joined += [row for row in expected if row[0] == str(key)]
    assert sorted(joined) == expected
    for parts in by_sequence.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        assert end <= length and end & (end - 1) == 0
    return by_sequence


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_whole_tables_round_trip(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    check([tuple(r) for r in docs.collect()], packing.pack_documents(docs, PATH).collect(), 2048)


def test_odd_texts_and_small_windows(spark, monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 3)
    texts = [None, "", " ", "\n\t\x0b x", "It's 'S O'Neill's.", "a.b...) c!?", "é. É İ ΣΣ.", "². 12,5;", "<|endoftext|> x <|ENDOFTEXT|>.",
             "e\u0301. Åß!! x's, 'S don't...", "İx. ½; a<b>.", "word " * 300, "x" * 5000, "tie", "tie"]
    docs = [(None if i == 3 else i, t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(docs, "doc_id int, text string").withColumn("start", F.lit("x")).coalesce(1)
    check(docs, packing.pack_documents(rows, PATH, length=16).collect(), 16)
    assert packing.pack_documents(rows.limit(0), PATH).collect() == []


def test_a_document_goes_where_the_sum_of_squares_is_least():
    draw = random.Random(3)
    packer = packing.WindowPacker(20)
    for n in range(400):
        size, before = draw.choice([3, 4, 7, 8, 13]), packer.counts.copy()
        results = []
        for level in [0, *np.flatnonzero(before)]:
            if level + size <= 20:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 20
                results.append((after ** 2).sum())
        packer.add(n, np.ones(size, "<u4"))
        assert (packer.counts ** 2).sum() == min(results)
    packer.finish()
    assert sum(len(piece[2]) for window in packer.full for piece in window) % 4 == 0
