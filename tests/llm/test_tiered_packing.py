"""Packing into windows of several lengths: every token once, no gaps, hardly any padding."""
import json
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from sealframe.llm import bpe, tiered_packing
from test_layout import ODD_TEXTS


def test_windows_are_full_and_hold_every_token_once():
    pick = random.Random(3)
    sizes = [min(9000, int(pick.paretovariate(0.7) * 20)) for _ in range(4000)] + [512, 1024, 2048, 4096, 1, 1]
    pieces = [(n, 0, np.arange(size, dtype="<u4"), size) for n, size in enumerate(sizes)]
    seen, gaps, cuts = {}, 0, 0
    for window, held in tiered_packing.fill_windows(pieces, (512, 1024, 2048)):
        length = sum(len(ids) for _, _, ids, _ in held)
        assert length == window or not window and length < 2048
        gaps += not window
        cuts += len(held)
        for doc, start, ids, _ in held:
            assert ids.tolist() == list(range(start, start + len(ids)))
            seen.setdefault(doc, []).append((start, len(ids)))
    assert gaps <= 1
    for doc, size in enumerate(sizes):
        spans = sorted(seen[doc])
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) == size
    # beyond the cuts that long documents need, few are made
    assert cuts - sum(-(-size // 2048) for size in sizes) < 0.02 * len(sizes)


def test_pieces_equal_direct_tokenisation(spark, monkeypatch):
    monkeypatch.setattr(tiered_packing, "POOL_TOKENS", 20_000)
    texts = [*ODD_TEXTS, None, "two words " * 3000] + [f"text {n} " * (n % 90) for n in range(900)]
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)] + [(None, "no id", 0)],
                                 "doc_id bigint, text string, window int").repartition(7)
    rows = tiered_packing.pack_tiers(docs, bpe.vocabulary("byte_bpe_50k.tiktoken"), step_tokens=8192, fan_in=3).collect()
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert json.loads(direct.to_str())["added_tokens"][0]["content"] in tiered_packing.END_OF_TEXT
    for n, text in [*enumerate(texts), (None, "no id")]:
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.start)
        assert [r.start for r in mine] == [sum(r.length for r in mine[:i]) for i in range(len(mine))]
        assert sum(r.length for r in mine) == len(ids) == mine[0].doc_tokens
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    sequences, steps = {}, {}
    for r in rows:
        sequences.setdefault((r.window, r.step, r.sequence_id), []).append((r.offset, r.length))
    for (window, step, _), spans in sequences.items():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        steps[window, step] = steps.get((window, step), 0) + window
    assert len({s for _, _, s in sequences}) == len(sequences)
    assert sum(sum(n for _, n in spans) < window for (window, _, _), spans in sequences.items()) <= 1
    assert sum(tokens != 8192 for tokens in steps.values()) <= 3
    assert tiered_packing.pack_tiers(docs.limit(0), bpe.vocabulary("byte_bpe_50k.tiktoken")).count() == 0
